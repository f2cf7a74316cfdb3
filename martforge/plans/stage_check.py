"""Do stage copies hold what the source held?  Lost, surplus and altered rows.

Source and copy are first reduced to a count and a digest for each range of ids,
which Spark combines before the shuffle.  Only ranges whose digests differ are
compared row by row, so checking a good copy moves almost nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.plans.stage import stage_columns
from martforge.plans.warehouse import Warehouse
from martforge.sources.feeds import repeated_sales, source_as_of

IDS_PER_RANGE = 65_536


def _rows(tables: dict[str, DataFrame], source: dict[str, DataFrame], side: str) -> DataFrame:
    """(table_name, id, row, side): id and hash of the copied columns, nulls told from values."""
    parts = []
    for name, df in tables.items():
        columns = stage_columns(name, source[name])
        row = F.xxhash64(*(x for c in columns for x in (F.col(c).isNull(), F.col(c))))
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(columns[0]).cast("bigint").alias("id"), row.alias("row"), F.lit(side).alias("side")))
    return reduce(DataFrame.unionByName, parts)


def compare(copies: dict[str, DataFrame], source: dict[str, DataFrame]) -> DataFrame:
    """(table_name, source_rows, stage_rows, missing_rows, surplus_rows, altered_rows)."""
    rows = _rows(source, source, "source").unionByName(_rows(copies, source, "stage"))
    rows = rows.withColumn("id_range", F.floor(F.col("id") / IDS_PER_RANGE))
    of = lambda side: F.count_if(F.col("side") == side)
    digest = F.sum(F.when(F.col("side") == "source", F.col("row").cast("decimal(38,0)")).otherwise(-F.col("row").cast("decimal(38,0)")))
    ranges = rows.groupBy("table_name", "id_range").agg(of("source").alias("source_rows"), of("stage").alias("stage_rows"), digest.alias("rest"))
    sizes = ranges.groupBy("table_name").agg(F.sum("source_rows").alias("source_rows"), F.sum("stage_rows").alias("stage_rows"))
    differing = ranges.where("source_rows <> stage_rows or rest <> 0").select(F.col("table_name").alias("t"), F.col("id_range").alias("r"))

    # One row for each range at most; known before the join, so that rows of equal ranges are not even shuffled.
    hashes = lambda side: F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("row"))))
    single = (rows.join(F.broadcast(differing), F.col("id_range").eqNullSafe(F.col("r")) & (F.col("table_name") == F.col("t")), "left_semi")
              .groupBy("table_name", "id").agg(of("source").alias("s"), of("stage").alias("c"), (hashes("source") != hashes("stage")).alias("differs")))
    both = (F.col("s") > 0) & (F.col("c") > 0)
    found = single.groupBy("table_name").agg(
        F.sum(F.when(F.col("c") == 0, F.col("s"))).alias("missing_rows"), F.sum(F.when(F.col("s") == 0, F.col("c"))).alias("surplus_rows"),
        F.sum(F.when(both & F.col("differs"), F.greatest("s", "c"))).alias("altered_rows"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    every = sizes.sparkSession.createDataFrame([(t,) for t in source], "table_name string")
    return (every.join(sizes, "table_name", "left").join(found, "table_name", "left")
            .select("table_name", *map(none, ["source_rows", "stage_rows", "missing_rows", "surplus_rows", "altered_rows"])))


def stage_vs_source(wh: Warehouse, raw: dict[str, DataFrame], cutoffs: dict[int, str]) -> DataFrame:
    """Compare the stage batches of ``cutoffs`` (batch id: cutoff it was loaded at) with the source as of then."""
    parts, repeated = [], repeated_sales(raw)
    for batch, cutoff in cutoffs.items():
        source, _ = source_as_of(raw, cutoff, repeated)
        copies = {t: wh.spark.read.parquet(wh.stage_path(batch, t)) for t in source}
        parts.append(compare(copies, source).withColumn("batch_id", F.lit(batch).cast("bigint")))
    log = wh.load_log().select("batch_id", "table_name", F.col("rows_loaded").alias("logged_rows"))
    return (reduce(DataFrame.unionByName, parts).join(log, ["batch_id", "table_name"], "left")
            .select("batch_id", "table_name", "source_rows", "stage_rows", "logged_rows", "missing_rows", "surplus_rows", "altered_rows"))
