"""Repair of conversations: faults, and the cheapest edits that make the turns alternate.

A sound conversation is an optional system turn followed by pairs of user and assistant, or
nothing. Edits go through the turns in order: Keep one (0), Rerole it to user or assistant (2),
Delete it (3; blank and repeated turns must go), or Insert an empty user or assistant turn (2).
A truncated turn that stays costs 1 more. Of equally cheap repairs the one whose edits, as
initials, come first in ASCII order is taken.

The search is a cost vector over the four states of such a conversation, carried from its end
to its start: what the rest costs from each state. Vectors less their minimum are few, so the
step over every block of four turns is worked out beforehand for each of them (the method of
the four Russians), and a conversation of n turns takes n/4 lookups. The edits are then read off
from the start; a block is expanded only there, back from the vector behind it, and the first
edit in ASCII order that keeps the least cost is the right one.

Turns are ordered by number, nulls first, then role and text. Null roles and texts read as
blank. Ordering, repeated turns and faults are worked out by Spark for all conversations at once,
so one may hold any share of the rows; a task gathers one letter for each turn of a conversation,
like the ``audit`` that it returns, and streams the texts themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from martforge.llm.files import few_rows_at_once, saved
from martforge.operators.windows import number_rows

BLANKS = " \t\n\x0b\x0c\r"
ENDS = ".!?"
#: Turns whose letters are joined in one step.
PART = 4096
BLOCK = 4

# States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state that an inserted or re-roled turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
#: From which states a kept turn may follow, by the initial of its role.
KEPT = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
SOUND = {"su", "ua", "au"}

# A turn is one letter: its role's initial (s, u, a or o for others) and its fault.
FAULTS = ("", "truncated", "blank", "duplicate")
INITIALS = "suao"
TURN = {chr(ord("A") + 4 * f + i): (initial, fault) for f, fault in enumerate(FAULTS) for i, initial in enumerate(INITIALS)}
#: All turns that must go are alike to the search.
ALIKE = {letter: "I" for letter, (_, fault) in TURN.items() if fault in ("blank", "duplicate")}
SEARCHED = sorted(set(TURN) - set(ALIKE) | set(ALIKE.values()))


def edits(turn: tuple[str, str], state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of what can become of a turn, in ASCII order."""
    initial, fault = turn
    yield "D", DELETE, state
    if fault in ("", "truncated"):
        extra = TRUNCATED * (fault == "truncated")
        if initial in KEPT and state in KEPT[initial][1]:
            yield "K", extra, KEPT[initial][0]
        yield "R", REROLE + extra, NEXT[state]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):      # more than a pair of turns is never worth inserting
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return costs


def _normal(costs: list[int]) -> tuple[tuple[int, ...], int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


class Tables:
    """Normalised cost vectors and the steps over every single turn and every block of turns."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        self.vectors = [_normal(_with_inserts([0, 99, 99, 0]))[0]]
        numbers = {self.vectors[0]: 0}
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}
        for number, after in enumerate(self.vectors):       # grows while new vectors turn up
            for letter in SEARCHED:
                before, added = _normal(_with_inserts([min(c + after[to] for _, c, to in edits(TURN[letter], state)) for state in range(4)]))
                if before not in numbers:
                    numbers[before] = len(self.vectors)
                    self.vectors.append(before)
                self.steps[number, letter] = numbers[before], added
        self.blocks = {(number, ""): (number, 0) for number in range(len(self.vectors))}
        for size in range(1, block + 1):
            longer = {}
            for (number, rest), (vector, added) in self.blocks.items():
                for letter in SEARCHED:
                    to, more = self.steps[vector, letter]
                    longer[number, letter + rest] = to, added + more
            self.blocks = longer
        self.traces: dict[tuple[int, str, int], tuple[str, int]] = {}

    def trace(self, after: int, letters: str, state: int) -> tuple[str, int]:
        """The edits of a block entered in ``state`` with the vector ``after`` behind it, and the state it leaves."""
        if (found := self.traces.get((after, letters, state))) is None:
            behind = [(after, 0)]
            for letter in reversed(letters):
                vector, added = self.steps[behind[-1][0], letter]
                behind.append((vector, behind[-1][1] + added))
            cost = lambda i, s: self.vectors[behind[-1 - i][0]][s] + behind[-1 - i][1]
            out, at, to = [], 0, state
            while at < len(letters):
                options = [(e, c + cost(at + 1, s), s, 1) for e, c, s in edits(TURN[letters[at]], to)]
                options.append(("I", INSERT + cost(at, NEXT[to]), NEXT[to], 0))
                edit, _, to, taken = min(o for o in options if o[1] == cost(at, to))
                out.append(edit)
                at += taken
            found = self.traces[after, letters, state] = "".join(out), to
        return found

    def repair(self, turns: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        turns = turns.translate(str.maketrans(ALIKE))
        cuts = [turns[i:i + self.block] for i in range(0, len(turns) - self.block + 1, self.block)]
        vector, cost = 0, 0
        for letter in reversed(turns[len(cuts) * self.block:]):
            vector, added = self.steps[vector, letter]
            cost += added
        rest, behind = vector, []
        for cut in reversed(cuts):
            behind.append(vector)
            vector, added = self.blocks[vector, cut]
            cost += added
        cost += self.vectors[vector][START]
        state, out = START, []
        for cut in cuts:
            done, state = self.trace(behind.pop(), cut, state)
            out.append(done)
        done, state = self.trace(0, turns[len(cuts) * self.block:], state)
        out.append(done)
        while state in (SYSTEM, USER):
            out.append("I")
            state = NEXT[state]
        return cost, "".join(out)


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows with null roles and texts as blanks, and ``same``: equal for equal turns of a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    same = F.md5(F.concat(conversation, F.lit(":"), F.length(role).cast("string"), F.lit(":"), role, text))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(same).alias("same"))



def _order(*first: str) -> list:
    return [F.asc_nulls_first(c) for c in (*first, "turn", "role", "same")]


def _letters(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, letters): one letter for each turn of each conversation, in order."""
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(shown == "", 2).when(F.right(shown, F.lit(1)).isin(*ENDS), 0).otherwise(1)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    turns = number_rows(rows.select("conv_id", "turn", "role", "same", fault.alias("fault"), kind.alias("kind")), "at", _order("conv_id"))
    repeated = turns.groupBy("same").agg(F.min("at").alias("seen"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = (F.col("at") > F.col("seen")) & (F.col("fault") != 2)
    letter = F.char(F.when(again, 3).otherwise(F.col("fault")) * 4 + F.col("kind") + ord("A"))
    joined = lambda place, piece: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, piece))), lambda x: x[piece]), "")
    parts = (turns.join(repeated, "same", "left").select("conv_id", "at", F.floor(F.col("at") / PART).alias("part"), letter.alias("letter"))
             .groupBy("conv_id", "part").agg(joined("at", "letter").alias("letters")))
    none = conversations.select("conv_id", F.lit(-1).cast("long").alias("part"), F.lit("").alias("letters")).distinct()
    return parts.unionByName(none).groupBy("conv_id").agg(joined("part", "letters").alias("letters"))


REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _report(tables: Tables):
    def report(batches):
        for batch in batches:
            rows = []
            for letters in batch.column("letters").to_pylist():
                turns = [TURN[letter] for letter in letters]
                faults = [fault for _, fault in turns]
                illegal = sum(a + b not in SOUND for (a, _), (b, _) in zip(turns, turns[1:]))
                rows.append((*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *tables.repair(letters)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.string())],
                                             ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])
    return report


def audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation of ``turns`` (conv_id, turn, role, text) or ``conversations`` (conv_id):
    the number of blank, duplicate and truncated turns, each counted by its first fault; of neighbours
    whose roles don't follow each other (illegal); and cost and edits (audit) of the repair."""
    letters = _letters(_ordered(turns), (turns if conversations is None else conversations).select("conv_id"))
    key = letters.schema["conv_id"].dataType.simpleString()
    with few_rows_at_once(turns.sparkSession):
        return saved(letters.mapInArrow(_report(Tables()), f"conv_id {key}, {REPORT}"), "conversation-edits")


def _repaired(batches) -> Iterator[tuple]:
    """Of rows in order, each conversation's audit row before its turns: (conversation, number, role, text) of
    the repaired turns, and (conversation, None, gaps, None) after the last one."""
    conversation, plan, at, state, number, turns = None, None, 0, START, 0, [None, None, 0]

    def inserted():
        nonlocal at, state, number
        while at < len(plan) and plan[at] == "I":
            at, state, number = at + 1, NEXT[state], number + 1
            yield conversation, number - 1, ROLES[state], ""

    def ended():
        yield from inserted()
        low, high, distinct = turns
        yield conversation, None, high - low + 1 - distinct if distinct else 0, None

    for batch in batches:
        for key, edits_of, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "turn", "role", "text"))):
            if edits_of is not None:
                if plan is not None:
                    yield from ended()
                conversation, plan, at, state, number, turns = key, edits_of, 0, START, 0, [None, None, 0]
                continue
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            yield from inserted()
            edit, at = plan[at], at + 1
            if edit != "D":
                state = KEPT[role[0]][0] if edit == "K" else NEXT[state]
                yield conversation, number, role if edit == "K" else ROLES[state], text
                number += 1
    if plan is not None:
        yield from ended()


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for conversation, number, role, text in rows:
        if number is None:
            yield conversation, role, digest.hexdigest()
            digest = hashlib.sha256()
        else:
            digest.update(f"{chr(10) * (number > 0)}{role}:{text}".encode())


def _turns_only(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (row for row in rows if row[1] is not None)


def _streamed(turns: DataFrame, audits: DataFrame, what, columns: str) -> DataFrame:
    """Send each conversation's audit and then its turns, in order, through ``what``."""
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", "audit")
    ordered = (plans.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions(F.asc_nulls_first("conv_id"), F.col("audit").isNull(), *_order()))
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        rows = what(_repaired(batches))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], arrow.names)

    with few_rows_at_once(turns.sparkSession):
        return saved(ordered.mapInArrow(run, schema), "repaired-conversations")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, turn from 0, role, text) that the edits in ``audits`` leave or insert."""
    return _streamed(turns, audits, _turns_only, "turn long, role string, text string")


def repair_report(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with ``gaps``, the turn numbers missing between a conversation's first and last, and
    ``repaired_sha256`` of the repaired turns, written ``role:text`` on a line each."""
    digests = _streamed(turns, audits, _digests, "gaps long, repaired_sha256 string").withColumnRenamed("conv_id", "of")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
