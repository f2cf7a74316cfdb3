"""Secrets in documents, with multipart credentials linked by position.

Keyword assignments, access key ids and long hex strings are reported wherever they
stand.  A bare random-looking string is weak evidence: it is reported only when an
access identifier stands within the same scope, and then so are the endpoints there.
Identifiers, candidates and endpoints meet in an interval join over position blocks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.files import saved

SCOPE = 300  # characters between the starts of parts that belong together


class Kind(NamedTuple):
    """A kind of span: its pattern, and the group that must have so many characters."""
    name: str
    pattern: str
    group: int
    least: int


BASE = [Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        Kind("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
        Kind("hex", r"[0-9a-f]{32,}", 0, 32)]
IDENTIFIER = Kind("identifier", r"""(?i)\b(?:client|account|user|access|key)[_-]?(?:id|name)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)""", 1, 3)
WEAK = Kind("linked", r"[A-Za-z0-9+/_-]{24,}={0,2}", 0, 24)
ENDPOINT = Kind("endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 8)
ORDER = [k.name for k in (*BASE, WEAK, ENDPOINT)]
SPAN = "array<struct<start:int,stop:int,found:string>>"


def _spans(text: str, kind: Kind) -> Column:
    """All leftmost matches as (start, stop, found), too short ones dropped.

    The gaps between the matches and the matches themselves alternate, so their
    running length gives the positions.
    """
    pattern = F.lit(kind.pattern)
    matches, judged = (F.regexp_extract_all(text, pattern, F.lit(g)) for g in (0, kind.group))
    zipped = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("all"), judged.alias("judged"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        stop = begin + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(begin.alias("start"), stop.alias("stop"), x["all"].alias("found"))
        long_enough = F.length(x["judged"]) >= kind.least
        return F.struct(stop.alias("at"), F.when(long_enough, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate(zipped, start, step, lambda acc: acc["spans"])
    return F.when(F.col(text).rlike(kind.pattern), spans).otherwise(F.array().cast(SPAN))


def _random_looking(found: Column) -> Column:
    """Letters of both cases and digits, as keys have and words, paths and numbers rarely do."""
    return found.rlike("[0-9].*[0-9]") & found.rlike("[a-z].*[a-z]") & found.rlike("[A-Z].*[A-Z]")


def _near(parts: DataFrame, others: DataFrame) -> DataFrame:
    """Those parts (doc, start, stop) with one of ``others`` in scope.

    Others are reduced to the first and last start per block, which is all that a part
    in the same or a neighbouring block can need, so no pairs are formed.
    """
    block = lambda start: F.floor(F.col(start) / SCOPE)
    ends = others.groupBy("doc", block("start").alias("block")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    blocks = F.explode(F.array(*(block("start") + i for i in (-1, 0, 1)))).alias("block")
    within = lambda c: F.abs(F.col(c) - F.col("start")) <= SCOPE
    return (parts.select("doc", "start", "stop", blocks).join(ends, ["doc", "block"])
            .where(within("first") | within("last")).select("doc", "start", "stop").distinct())


def linked_credentials(found: DataFrame) -> DataFrame:
    """Weak candidates with an identifier in scope, and the endpoints in scope of those.

    Takes ``doc, ids, weak, endpoints`` (arrays of spans); returns ``doc, kind, start, stop``.
    """
    parts = lambda c: found.where(F.size(c) > 0).select("doc", F.explode(c).alias("s")).select("doc", "s.start", "s.stop").distinct()
    linked = _near(parts("weak"), parts("ids"))
    return (linked.withColumn("kind", F.lit(WEAK.name))
            .unionByName(_near(parts("endpoints"), linked).withColumn("kind", F.lit(ENDPOINT.name))))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, n_assign, n_access, n_hex, base_sha256, spans`` for every row.

    ``spans`` lists kind:start:stop of everything reported, by start and then kind,
    comma-joined; positions count code points and stops are exclusive.
    ``base_sha256`` is the digest of that list without linked parts.  A null text is
    empty and has no spans.  Repeated rows each keep their row, an empty table gives
    an empty result, and other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    base = rows.select("key", "text", F.xxhash64("text").alias("doc"), *(_spans("text", k).alias(k.name) for k in BASE),
                       *(_spans("text", k).alias(k.name) for k in (IDENTIFIER, WEAK, ENDPOINT)))
    known = F.concat(*(F.col(k.name) for k in BASE))
    found = saved(base.select(
        "key", "doc", *(k.name for k in BASE), F.concat("access", "identifier").alias("ids"), F.col("endpoint").alias("endpoints"),
        # What a base span already covers is reported once.
        F.filter(WEAK.name, lambda w: _random_looking(w["found"]) & ~F.exists(
            known, lambda b: (b["start"] < w["stop"]) & (w["start"] < b["stop"]))).alias("weak")), "secret-spans")

    extra = linked_credentials(found).groupBy("doc").agg(F.collect_set(F.struct(
        "start", F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind")).cast("int").alias("rank"), "stop")).alias("extra"))
    with_rank = lambda rank: lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["stop"].alias("stop"))
    ranked = F.concat(*(F.transform(k.name, with_rank(i)) for i, k in enumerate(BASE, 1)))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, ORDER)), s["rank"]), s["start"], s["stop"])), ",")
    both = F.concat(ranked, F.coalesce("extra", F.array().cast("array<struct<start:int,rank:int,stop:int>>")))
    return found.join(extra, "doc", "left").select(
        F.col("key").alias(key), *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE),
        F.sha2(listed(ranked), 256).alias("base_sha256"), listed(both).alias("spans"))
