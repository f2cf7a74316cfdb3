"""Conversation repair, dataset manifests and language identification."""

import hashlib
import random

import plain
import pytest
from pyspark.sql import functions as F

from martforge.llm import conversations, manifest
from martforge.llm.conversations import Tables, audit, repair_report, repaired_turns
from martforge.llm.languages import fit, identify
from martforge.llm.manifest import build_manifest, verify_copies

RANDOM = random.Random(3)
# Turns made up for the tests.
ROLES = ["user", "assistant", "system", "tool", "", "user", "assistant"]
SAID = ["Yes.", "Why not?", "No", "cut off", "  ", "", "Done! ", "A\nB.", "Über?"]


def test_block_search_equals_trying_all_edits():
    tables = Tables()
    letters = {turn: letter for letter, turn in conversations.TURN.items()}
    for n in [*range(7), 9, 12, 17] * 40:
        turns = [(RANDOM.choice(ROLES), RANDOM.choice(SAID)) for _ in range(n)]
        *_, cost, edits, _ = plain.repair(turns)
        seen, word = set(), ""
        for role, text in turns:
            shown = text.rstrip()
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
            seen.add((role, text))
            word += letters[role[:1] if role[:1] in ("s", "u", "a") else "o", fault]
        assert tables.repair(word) == (cost, edits), turns


@pytest.fixture(scope="module")
def talks():
    rows = []
    for c in [None, *range(40)]:
        for turn in range(RANDOM.randint(1, 9)):
            rows.append((c, RANDOM.choice([None, turn, turn, turn + 2]), RANDOM.choice(ROLES + [None]), RANDOM.choice(SAID + [None])))
    long = [(99, i, ("user", "assistant")[i % 2], f"Turn {i // 3}.") for i in range(10_000)]
    return rows + long


def test_repair_of_conversations(spark, talks, monkeypatch):
    monkeypatch.setattr(conversations, "PART", 7)
    df = spark.createDataFrame(talks, "conv_id long, turn long, role string, text string").withColumn("letters", F.lit("own"))
    others = spark.createDataFrame([(500,), (1,)], "conv_id long")
    edits = audit(df, df.select("conv_id").union(others))
    got = {r.conv_id: r for r in repair_report(df, edits).collect()}
    assert set(got) == {r[0] for r in talks} | {500}
    same = lambda c, role, text: hashlib.md5(f"{'' if c is None else c}:{len(role)}:{role}{text}".encode()).digest()
    repaired = {}
    for r in repaired_turns(df, edits).collect():
        repaired.setdefault(r.conv_id, []).append((r.turn, f"{r.role}:{r.text}"))
    for c, r in got.items():
        mine = [(t, role if role is not None else " ", text if text is not None else " ") for k, t, role, text in talks if k == c]
        mine.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], same(c, x[1], x[2])))
        if len(mine) < 100:
            assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == plain.repair([x[1:] for x in mine])
        numbers = {t for t, *_ in mine if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert plain.sha("\n".join(t for _, t in sorted(repaired.get(c, [])))) == r.repaired_sha256
    assert len(got[99].audit) >= 10_000 and got[99].duplicate > 3000
    assert (got[500].cost, got[500].audit) == (0, "")


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none, audit(none)).collect() == []


def test_manifest_equals_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BAND", 2)
    monkeypatch.setattr(manifest, "WIDTH", 9)
    sizes = {None: 1, "a": 3, "b": 4, "hot": 300, "Ä": 28, "": 9, **{f"s{i}": 1 for i in range(9)}}
    rows = [(i, source, RANDOM.choice([None, "en"]), RANDOM.choice([None, 5]), RANDOM.choice([None, "", "é\nx", f"t{i}"]))
            for source, n in sizes.items() for i in RANDOM.sample(range(1000), n)]
    rows += [rows[40], rows[40], (None, "a", None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    got = verify_copies(df.withColumn("tree", F.lit("own")), {}).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted(plain.manifest(rows), key=key)
    assert all(r.verified and r.folded_root == r.root for r in got)
    changed = df.withColumn("received", F.regexp_replace("text", "\n", ""))
    bad = {r.doc_id for r in verify_copies(changed, {"text": "received"}).collect() if not r.verified}
    assert bad == {r[0] for r in rows if r[4] and "\n" in r[4]}


def test_manifest_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert build_manifest(none).collect() == []


def test_languages_of_unseen_texts(spark):
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "er"], "cc": ["kä", "lo", "ño", "ei"]}
    word = lambda language: "".join(RANDOM.choices(parts[language], k=RANDOM.randint(2, 5)))
    text = lambda language, n: " ".join(word(language) for _ in range(n)).title()
    known = [(text(language, 60), language) for language in parts for _ in range(30)] + [(None, "aa"), ("kalo", None), ("", "bb"), ("é a é b ei", "aa"), ("é u ei", "bb")]
    model = fit(spark.createDataFrame(known, "text string, language string"))
    assert model.languages == ["aa", "bb", "cc"]
    asked = [(i, text(language, 12), language) for i, language in enumerate([*parts] * 40)]
    odd = [(1000, None, "und"), (1001, "", "und"), (1002, "12 ½ — ²!", "und"), (None, text("bb", 300_000), "bb"), (1003, text("cc", 9).replace("ä", "ä"), "cc")]
    df = spark.createDataFrame(asked + odd, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in identify(df, model).collect()}
    right = [got[i].lang_pred == language for i, _, language in asked]
    assert sum(right) >= 0.95 * len(right)
    assert all(got[i].lang_pred == language for i, _, language in odd)
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1000].score == 0
    nothing = fit(spark.createDataFrame([], "text string, language string"))
    assert {r.lang_pred for r in identify(df, nothing).collect()} == {"und"}
