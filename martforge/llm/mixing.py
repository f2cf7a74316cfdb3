"""Mixing sources to target weights by Poisson replication.

Every document is written k times, k drawn from a Poisson distribution whose mean
is the repetition rate its source needs to reach its share of the mixture.  The
draw inverts the distribution at a hash of the document, so it repeats exactly and
needs no coordination between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources that fit a local table; above it the rates stay distributed.
LOCAL_SOURCES = 10_000


def _unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _cumulative_poisson(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... up to where double precision ends, for one mean."""
    # Ten deviations above the mean leave less than 2**-53.
    last = (mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        log_p = F.when(k == 0, -mean).otherwise(acc["log_p"] + F.log(mean) - F.log(F.greatest(k, F.lit(1)).cast("double")))
        total = acc["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.array_append(acc["sums"], total).alias("sums"))

    return F.aggregate(F.sequence(F.lit(0), last), start, step, lambda acc: acc["sums"])


def repetition_rates(docs: DataFrame, target: DataFrame | None, source: str, alpha: float) -> DataFrame:
    """Per source: how often a document must appear on average for the mixture to hold its share.

    ``target`` has ``source, weight``; sources it lacks have weight 0.  Without it the
    weight of a source is its number of documents to the power ``alpha``, which lifts
    small sources.  The mixture is as large as the input.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if target is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(alpha)))
    else:
        weights = target.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = (counts.alias("c").join(weights.alias("w"), F.col("c.source").eqNullSafe(F.col("w.source")), "left")
                    .select("c.source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    rows, weights = weighted.agg(F.sum("n"), F.sum("weight")).first()
    per_weight = (rows or 0) / weights if weights else 0.0
    return weighted.select("source", (F.lit(per_weight) * F.col("weight") / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, target: DataFrame | None = None, source: str = "source", key: str = "doc_id",
                text: str = "text", alpha: float = 0.5, seed: int = 0) -> DataFrame:
    """Replicate every document by its source's rate and shuffle the result globally.

    Returns the columns of ``docs`` and ``repeat`` (0 for the first appearance); a
    ``repeat`` column of the input is replaced.  The draw depends on seed, key and
    text, so repeated rows appear equally often.  Null sources are one source of
    their own, null keys and texts are allowed, and an empty table stays empty.
    """
    spark = docs.sparkSession
    rates = repetition_rates(docs, target, source, alpha)
    # A table of rates that is known to be small is broadcast, so that documents meet it without a shuffle.
    local = rates.limit(LOCAL_SOURCES + 1).collect()
    if len(local) <= LOCAL_SOURCES:
        rates = F.broadcast(spark.createDataFrame(local, rates.schema))
    sums = rates.select(F.struct("source").alias("from"), F.when(F.col("rate") > 0, _cumulative_poisson(F.col("rate"))).alias("sums"))
    # The input row travels as one column, so that none of its names can clash.
    row = F.struct(*(F.col(c) for c in docs.columns if c != "repeat")).alias("row")
    drawn = (docs.select(row, F.struct(F.col(source).alias("source")).alias("from"), _unit_hash(F.lit(seed), F.col(key), F.col(text)).alias("at"))
             .join(sums, "from")
             .withColumn("times", F.size(F.filter("sums", lambda p: p <= F.col("at"))))
             .where("times > 0"))
    copies = drawn.select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("repeat"))
    order = F.xxhash64(F.lit(seed + 1), F.col("row")[key], F.col("repeat"), F.col("row")[text])
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "repeat")
