"""Rows delivered more than once, and counts that must not cost a sketch for each row."""

from martforge.plans.pipeline import _write_observed
from martforge.plans.reload import differing_rows
from martforge.session import apply_job_conf
from martforge.sources import tables
from martforge.sources.tables import key_counts, once_by_key, once_given_repeated, repeated_keys, repeated_rows


def test_only_repeated_rows_are_shuffled(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, "d")], "item_id long, text string")
    repeated = repeated_keys(lines, "invoice_lines")
    assert {r.item_id for r in repeated.collect()} == {2, None}
    once = once_given_repeated(lines, "invoice_lines", repeated)
    assert sorted(map(str, once.collect())) == sorted(map(str, once_by_key(lines, "invoice_lines").collect()))


def test_more_keys_take_more_tasks(spark, monkeypatch):
    """No task counts all keys of the one file that holds them."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    counts = key_counts(spark.range(0, 100, 1, 1).selectExpr("id % 90 as item_id"), "invoice_lines")
    assert sorted(r["count"] for r in counts.collect()) == [1] * 80 + [2] * 10
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "partial_count" in plan.split("Exchange")[0] and "partial_count" not in plan.split("Exchange")[1]
    assert counts.rdd.getNumPartitions() == 11


def test_stored_copies_are_not_searched_again(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, "d")], "item_id long, text string")
    copies = repeated_rows(lines, "invoice_lines")
    assert copies.count() == 4
    once = once_given_repeated(lines, "invoice_lines", copies, copies)
    assert sorted(map(str, once.collect())) == sorted(map(str, once_by_key(lines, "invoice_lines").collect()))
    assert "LeftSemi" not in once._jdf.queryExecution().optimizedPlan().toString()


def test_months_are_written_by_the_tasks_that_have_them(spark, tmp_path):
    rows = spark.range(0, 100, 1, 4).selectExpr("id", "id % 2 as month")
    assert _write_observed(rows, f"{tmp_path}/fact", "month", key="id") == {"rows": 100, "max_key": 99}
    assert [len(list((tmp_path / "fact" / f"month={m}").glob("*.parquet"))) for m in (0, 1)] == [4, 4]


def test_differing_rows_count_repeats_and_nulls(spark):
    one = spark.createDataFrame([(1, None), (None, 1), (2, 2), (2, 2), (3, 3)], "a int, b int")
    other = spark.createDataFrame([(None, 1), (None, 1), (2, 2), (3, 3)], "a int, b int")
    assert differing_rows(one, one) == 0
    assert differing_rows(one, other) == 3


def test_rows_are_told_from_copies_by_a_plain_key(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, "d")], "item_id long, text string")
    copies = repeated_rows(lines, "invoice_lines")
    once = once_given_repeated(lines, "invoice_lines", copies, copies)
    assert sorted(map(str, once.collect())) == sorted(map(str, once_by_key(lines, "invoice_lines").collect()))
    joins = [line for line in once._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LeftAnti" in line]
    assert joins and not any("coalesce" in line for line in joins)


def test_months_are_written_without_sorting_the_rows(spark, tmp_path):
    apply_job_conf(spark)
    spark.sql(f"create table unsorted_months (id long, month long) using parquet partitioned by (month) location '{tmp_path}/months'")
    try:
        plan = spark.sql("explain insert into unsorted_months select id, id % 40 from range(100)").first()[0]
    finally:
        spark.sql("drop table unsorted_months")
    assert "Insert" in plan and "Sort" not in plan
