"""Benchmark passages in documents: a prefix-filtered containment join.

A window is 13 consecutive words of a benchmark item, or the whole of a shorter
item.  A document that contains a window also contains each of its shingles, so
one shingle per window is enough to find it: the rarest.  Documents join the
windows on that shingle, the window's length and the shingle's place in it bound
where it can lie, and its words are then compared with the document's own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.files import saved
from martforge.llm.text import SEPARATORS, ascii_lower, words_between

WINDOW = 13
SHINGLE = 4
# Windows are broadcast in blocks of at most so many bytes of words.
BLOCK_BYTES = 8 << 20
MIN_SHARE = 20  # one word in so many must be hit


def _words(text: str) -> Column:
    return words_between(ascii_lower(F.col(text)), SEPARATORS)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows (``words``) with the ids of the items that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return (items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


def _shingles(words: str, size: int) -> Column:
    """A hash of ``size`` words from every place on."""
    rest = ", ".join(f"get({words}, i + {j})" for j in range(1, size))
    return F.expr(f"transform({words}, (w, i) -> xxhash64(w{', ' * bool(rest)}{rest}))")


def _rarest_shingles(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """Every window with the hash and the place of its rarest shingle.

    A shingle is at most as frequent as its rarest word, so shingles are ordered by
    how often that word occurs in all documents.
    """
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    counts = docs.select(F.explode(_words(text)).alias("word")).groupBy("word").count().join(vocabulary, "word", "right")
    places = windows.select("id", "words", "items", "size", F.posexplode("words").alias("place", "word")).join(counts, "word")
    ordered = places.groupBy("id").agg(
        F.first("words").alias("words"), F.first("items").alias("items"), F.first("size").alias("size"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("n")))), lambda x: x["n"]).alias("n"))
    rarity = F.expr("""array_min(transform(sequence(0, size(words) - size),
        i -> struct(array_min(slice(n, i + 1, size)) as n, i as place)))""")
    return ordered.select("id", "words", "items", "size", rarity["place"].alias("place"))


def find_windows(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Occurrences of benchmark windows: ``doc`` (hash of the text), ``start, stop, items``.

    Equal texts give equal rows.  Nothing is returned for null texts and null items.
    """
    spark = docs.sparkSession
    found = benchmark_windows(benchmark, window).withColumns(
        {"id": F.xxhash64("words"), "size": F.least(F.size("words"), F.lit(SHINGLE))})
    prefixes = _rarest_shingles(docs, found, text)
    rows = saved(prefixes.select("words", "items", "size", "place"), "benchmark-windows")
    # Blocks have one shingle size and a bounded number of bytes.
    sizes = rows.groupBy("size").agg(F.sum(F.length(F.array_join("words", " ")) * 4 + 200).alias("bytes")).collect()
    whole = docs.select(F.col(text).alias("text")).where("text is not null")
    hits = []
    for size, n_bytes in sizes:
        blocks = n_bytes // BLOCK_BYTES + 1
        for block in range(blocks):
            part = rows.where((F.col("size") == size) & (F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)).select(
                F.expr(_at("words", "place", size)).alias("shingle"), F.col("words").alias("window"), "items", "place")
            split = whole.select(F.xxhash64("text").alias("doc"), _words("text").alias("words"))
            # The outer form keeps Spark from testing the shingles for emptiness before it has split the text.
            places = split.select("doc", "words", _shingles("words", size).alias("shingles")).select(
                "doc", "words", F.posexplode_outer("shingles").alias("at", "shingle"))
            start = F.col("at") - F.col("place")
            hits.append(places.join(F.broadcast(part), "shingle")
                        .where((start >= 0) & (start + F.size("window") <= F.size("words")))
                        .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
                        .select("doc", start.alias("start"), (start + F.size("window")).alias("stop"), "items"))
    return reduce(DataFrame.unionByName, hits) if hits else spark.createDataFrame([], "doc long, start int, stop int, items array<string>")


def _at(words: str, place: str, size: int) -> str:
    return f"xxhash64({', '.join(f'get({words}, {place} + {j})' for j in range(size))})"


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Judge every document: ``key, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, and a document is
    contaminated if that is at least one word in ``MIN_SHARE``.  Null and empty texts
    have no words and are clean, items without words are never found, items without
    an id count as hits but not as items.  Repeated rows each keep their row, an
    empty table gives an empty result, and other columns are ignored.
    """
    # Intervals of one text, in order: each adds what lies beyond the furthest stop so far.
    n_hit = F.expr("""aggregate(array_sort(spans), struct(0 as stop, 0L as n), (acc, s) -> struct(
        greatest(acc.stop, s.stop) as stop, acc.n + greatest(0, s.stop - greatest(acc.stop, s.start)) as n), acc -> acc.n)""")
    hits = (find_windows(docs, benchmark, text).groupBy("doc")
            .agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set("items").alias("items"))
            .select("doc", n_hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    # Counting needs no lower-casing: upper-case letters are word characters here.
    n_words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    n, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (docs.select(F.col(key), F.xxhash64(text).alias("doc"), n_words.alias("n_words")).join(hits, "doc", "left")
            .select(key, "n_words", n.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    ((n > 0) & (MIN_SHARE * n >= F.col("n_words"))).alias("contaminated")))
