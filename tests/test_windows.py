"""Global windows over sorted ranges equal plain global windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.operators.keys import assign_keys
from martforge.operators.windows import global_rank_and_running_sum, number_rows


def check(df, descending, ranges):
    got = global_rank_and_running_sum(df, "v", descending=descending, tie_break=["id"], rank_col="r",
                                      running_sum_col="s", total_col="t", ranges=ranges)
    by_value = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    w = Window.orderBy(by_value, F.col("id"))
    plain = df.select("id", "v", F.rank().over(Window.orderBy(by_value)).alias("r"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                      F.sum("v").over(Window.partitionBy()).alias("t"))
    rows = lambda d: sorted((r.id, r.r, r.s, r.t) for r in d.collect())
    assert rows(got) == rows(plain)


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("ranges", [None, 16])
def test_rank_and_running_sum_equal_plain(spark, descending, ranges):
    rnd = random.Random(7)
    # ties on purpose, and a null now and then
    rows = [(i, rnd.choice([5, 5, 5, 10, 20, 20, 33, 40, 41, 60]) if i % 97 else None) for i in range(2000)]
    check(spark.createDataFrame(rows, "id long, v long"), descending, ranges)


@pytest.mark.parametrize("value", [7, None])
def test_one_value_for_all_rows_takes_several_tasks(spark, value):
    df = spark.createDataFrame([(i, value) for i in range(1000)], "id long, v long")
    check(df, True, 8)
    placed = number_rows(df, "at", [F.col("v"), F.col("id")], ranges=8)
    assert [r.at for r in placed.orderBy("id").collect()] == list(range(1000))
    assert df.repartitionByRange(8, "v", "id").select(F.spark_partition_id()).distinct().count() == 8


def test_empty_table(spark):
    check(spark.createDataFrame([], "id long, v long"), True, None)


def test_assign_keys_dense_and_ordered(spark):
    df = spark.createDataFrame([(i * 3, i % 4) for i in range(500)], "nk long, v long")
    keyed = assign_keys(df, "key", ["nk", "v"], start=100).collect()
    by_nk = sorted(keyed, key=lambda r: r.nk)
    assert [r.key for r in by_nk] == list(range(101, 601))
