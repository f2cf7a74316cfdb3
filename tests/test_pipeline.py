"""Load pipelines end to end on the smallest tables: publishing, reruns,
failure handling, coverage accounting and the restartable stream."""

import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.operators.quality import scd2_history_checks
from martforge.plans.fact import FACT_COLUMNS, fact_candidates
from martforge.plans.pipeline import etl_incremental, etl_initial, star
from martforge.plans.stage import StageLoadError, stage_load
from martforge.plans.warehouse import Warehouse
from martforge.sources.feeds import source_as_of
from martforge.sources.tables import once_by_key, read_sources
from martforge.streaming.fact_stream import FactStream, read_line_stream


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def loaded(spark, small):
    raw = read_sources(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = etl_initial(spark, raw, wh)
    second = etl_incremental(spark, raw, wh)
    return raw, wh, first, second


def test_counts_and_publish(spark, loaded):
    raw, wh, first, second = loaded
    s = star(wh)
    for t in ["dim_time", "dim_product", "dim_customer", "fact_sales"]:
        assert s[t].count() == second.counts[t]["rows"]
    assert second.counts["dim_time"]["rows"] == 1826
    assert first.counts["fact_sales"]["rows"] + second.counts["fact_sales"]["added"] == \
        second.counts["fact_sales"]["rows"]
    keys = s["fact_sales"].agg(F.count("*"), F.countDistinct("sale_item_key"), F.countDistinct("item_id")).first()
    assert keys[0] == keys[1] == keys[2]
    new_min = s["fact_sales"].filter("batch_id = 2").agg(F.min("sale_item_key")).first()[0]
    old_max = s["fact_sales"].filter("batch_id = 1").agg(F.max("sale_item_key")).first()[0]
    assert new_min > old_max


def test_history_rules_hold(spark, loaded):
    _, wh, _, _ = loaded
    s = star(wh)
    res = (scd2_history_checks(s["dim_product"], "product", "product_id")
           .unionByName(scd2_history_checks(s["dim_customer"], "customer", "customer_id")))
    assert all(r.violations == 0 for r in res.collect())


def test_rerun_adds_nothing(spark, small):
    raw = read_sources(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    etl_initial(spark, raw, wh)
    etl_incremental(spark, raw, wh)
    again = etl_incremental(spark, raw, wh)
    assert {t: e["added"] for t, e in again.counts.items()} == {
        "dim_time": 0, "dim_product": 0, "dim_customer": 0, "fact_sales": 0}


def test_failing_copy_is_logged_and_not_published(spark, small):
    raw = read_sources(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    state, _ = source_as_of(raw, "2024-01-01")
    with pytest.raises(StageLoadError):
        stage_load(wh, state, fail_on={"customers"})
    log = {r.table_name: r for r in wh.load_log().collect()}
    assert [t for t, r in log.items() if r.status == "SUCCESS"] and log["customers"].status == "FAILED"
    assert "customers" in log["customers"].error_message
    assert "invoices" not in log and "invoice_lines" not in log
    assert wh.manifest() is None
    # the next batch id follows the failed one
    assert wh.next_batch_id() == 2


def test_stream_is_restartable_and_matches_batch_build(spark, small, loaded):
    raw, wh, _, _ = loaded
    first = {t: wh.read(t, entry=e) for t, e in wh.manifest(seq=1).items()}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    invoices = once_by_key(raw["invoices"], "invoices")
    job = FactStream(spark, invoices, first["dim_time"], first["dim_product"],
                     first["dim_customer"], out)
    src = read_line_stream(spark, small, "invoice_lines.parquet")
    job.run(src, f"{out}/_checkpoint")
    job.run(read_line_stream(spark, small, "invoice_lines.parquet"), f"{out}/_checkpoint")
    got = job.result()
    expected = fact_candidates(once_by_key(raw["invoice_lines"], "invoice_lines"), invoices,
                               first["dim_time"], first["dim_product"], first["dim_customer"])
    cols = [c for c in got.columns]
    assert got.count() == got.select("item_id").distinct().count()
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_stream_loads_lines_whose_invoice_comes_later(spark, small, loaded):
    raw, wh, _, _ = loaded
    s = star(wh)
    invoices = once_by_key(raw["invoices"], "invoices")
    dims = (s["dim_time"], s["dim_product"], s["dim_customer"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = {r.item_id for r in fact_candidates(once_by_key(raw["invoice_lines"], "invoice_lines"), invoices, *dims)
            .select("item_id").collect()}

    def run(known):
        job = FactStream(spark, known, *dims, f"{folder}/out")
        job.run(read_line_stream(spark, small, "invoice_lines.parquet"), f"{folder}/checkpoint")
        return [r.item_id for r in job.result().select("item_id").collect()]

    early = run(invoices.filter("sale_id % 2 = 0"))
    assert 0 < len(early) < len(want)
    for _ in range(2):
        late = run(invoices)
        assert len(late) == len(want) and set(late) == want


def test_many_small_files_make_one_batch(spark, small, loaded):
    raw, wh, _, _ = loaded
    s = star(wh)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw["invoice_lines"].repartition(6).write.parquet(f"{folder}/lines")
    job = FactStream(spark, once_by_key(raw["invoices"], "invoices"), s["dim_time"], s["dim_product"], s["dim_customer"], f"{folder}/out")
    job.run(read_line_stream(spark, f"{folder}/lines"), f"{folder}/checkpoint")
    assert spark.read.parquet(f"{folder}/out/fact").select("epoch").distinct().count() == 1
