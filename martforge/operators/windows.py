"""Global ordered windows without a single-partition exchange.

``Window.orderBy(x)`` with no partition moves every row into one task.  Here
Spark range-partitions the rows by the whole order, tie-break columns
included, so equal values spread over as many tasks as they need.  Each range
is sorted and written with the place of every row in it; what is before a
range (rows, sums, the start of a tie that crosses its border) then comes from
a table of one row per range.  That table alone is ordered in one task, and it
is broadcast back: its size is the number of tasks, not of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import new_run_dir

_PLACE_BITS = 33      # monotonically_increasing_id keeps the place in its low bits


def _sorted_ranges(df: DataFrame, order: list[Column], ranges: int | None) -> DataFrame:
    """The rows with ``_range`` and ``_place``, as written to the shared folder.

    Range bounds come from a sample, so a range is only fixed once it is stored."""
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    path = new_run_dir(df.sparkSession, "sorted")
    dealt.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns, F.shiftright("_id", _PLACE_BITS).alias("_range"),
                         F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place"))


def number_rows(df: DataFrame, column: str, order: list[Column], ranges: int | None = None) -> DataFrame:
    """Add ``column``: the position (from 0) of every row in the global ``order``."""
    rows = _sorted_ranges(df, order, ranges)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(before), "_range")
            .select(*df.columns, (F.col("_before") + F.col("_place")).alias(column)))


def global_rank_and_running_sum(df: DataFrame, value: str, *, descending: bool = True,
                                tie_break: list[str] | None = None, rank_col: str = "rank",
                                running_sum_col: str = "running_sum", total_col: str = "total",
                                ranges: int | None = None) -> DataFrame:
    """Add the global rank, running sum and total of ``value``.

    Equal to ``rank() OVER (ORDER BY value)``, ``sum(value) OVER (ORDER BY value,
    tie_break...)`` and ``sum(value) OVER ()`` with nulls last."""
    by_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [by_value] + [F.col(c).asc_nulls_last() for c in tie_break or []]
    inside = Window.partitionBy("_range").orderBy("_place")
    rows = (_sorted_ranges(df, order, ranges)
            .withColumn("_rank", F.rank().over(Window.partitionBy("_range").orderBy(by_value)))
            .withColumn("_sum", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))))

    whole = Window.orderBy("_range")
    earlier = whole.rowsBetween(Window.unboundedPreceding, -1)
    # Struct-wrapped, because min_by and max_by would pass over a null value.
    spans = (rows.groupBy("_range")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"), F.max("_rank").alias("_last_rank"),
                  F.min(F.struct("_place", value))[value].alias("_first"),
                  F.max(F.struct("_place", value))[value].alias("_last"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .withColumn("_sum_before", F.sum("_s").over(earlier))
             .withColumn("_total", F.sum("_s").over(Window.partitionBy()))
             .withColumn("_goes_on", (F.col("_before") > 0) & F.lag("_last").over(whole).eqNullSafe(F.col("_first"))))
    # Where the last tie of each range starts, unless it came over from the range before.
    starts = F.when(~F.col("_goes_on") | (F.col("_last_rank") > 1), F.col("_before") + F.col("_last_rank"))
    spans = (spans.withColumn("_starts", starts)
             .withColumn("_first_rank", F.when(F.col("_goes_on"), F.last("_starts", ignorenulls=True).over(earlier))
                         .otherwise(F.col("_before") + 1))
             .select("_range", "_before", "_sum_before", "_total", "_first_rank"))
    rank = F.when(F.col("_rank") == 1, F.col("_first_rank")).otherwise(F.col("_before") + F.col("_rank"))
    running = F.when(F.col("_sum_before").isNotNull() | F.col("_sum").isNotNull(),
                     F.coalesce("_sum_before", F.lit(0)) + F.coalesce("_sum", F.lit(0)))
    return (rows.join(F.broadcast(spans), "_range")
            .select(*df.columns, rank.cast("int").alias(rank_col), running.alias(running_sum_col),
                    F.col("_total").alias(total_col)))
