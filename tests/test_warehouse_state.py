"""What the warehouse keeps from load to load: log, published stage, item index, catalog views, and the
checks, cube and series built on them."""

import datetime as dt
import tempfile
from functools import reduce
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import cube, reports
from martforge.plans.constraints import constraint_violations
from martforge.plans.fact import item_bitmaps, without_stored
from martforge.plans.pipeline import etl_incremental, etl_initial, etl_series, star
from martforge.plans.stage import audit_stage_log, read_stage, sales_by_load, stage_load, stage_log_published, with_audit
from martforge.plans.stage_check import compare, stage_vs_source
from martforge.plans.views import REPORT_VIEWS, register_report_views
from martforge.plans.warehouse import Warehouse
from martforge.sources.feeds import repeated_sales, source_as_of
from martforge.sources.tables import read_sources


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def wh(spark, raw):
    """Both loads; the report views were registered after the first."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    etl_initial(spark, raw, wh)
    register_report_views(wh, "views_test")
    etl_incremental(spark, raw, wh)
    return wh


def test_buyers_are_told_apart_for_the_top_products_only(spark, wh):
    """The names of a product version are not shuffled with every customer who bought it."""
    plan = spark.table("views_test.v_r02_top_products")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counts = [line for line in plan if "count(distinct customer_key" in line]
    assert counts and not any("sum(" in line for line in counts)


@pytest.mark.parametrize("view", REPORT_VIEWS)
def test_views_show_the_newest_star(spark, wh, view):
    name = REPORT_VIEWS[view][0]
    report = audit_stage_log(wh.load_log()) if name == "audit_stage_log" else getattr(reports, name)(star(wh))
    got = spark.table(f"views_test.{view}")
    assert got.columns == report.columns and rows(got) == rows(report)


def test_checks_find_nothing_in_a_good_warehouse(spark, raw, wh):
    found = constraint_violations({**star(wh), "load_log": wh.load_log()}).collect()
    assert len(found) == 75 and not any(r.violations for r in found)
    for r in stage_vs_source(wh, raw, {1: "2024-01-01", 2: "2026-01-01"}).collect():
        assert r.source_rows == r.stage_rows == r.logged_rows > 0
        assert (r.missing_rows, r.surplus_rows, r.altered_rows) == (0, 0, 0)


def test_planted_violations_are_found(spark, wh):
    tables = {**star(wh), "load_log": wh.load_log().withColumn("status", F.lit("DONE"))}
    one = tables["fact_sales"].orderBy("item_id").limit(1)
    tables["fact_sales"] = tables["fact_sales"].union(one.withColumns({
        "quantity": F.lit(0), "customer_key": F.lit(-5).cast("long"), "tax_rate": F.lit(None).cast("decimal(5,2)")}))
    tables["dim_time"] = tables["dim_time"].withColumn("day_of_week", F.when(F.col("time_key") % 100 == 1, 7).otherwise(F.col("day_of_week")))
    months = tables["dim_time"].where("time_key % 100 = 1").count()
    found = {(r.constraint_kind, r.table_name, r.rule): r.violations for r in constraint_violations(tables).collect() if r.violations}
    assert found == {("primary_key", "fact_sales", "sale_item_key"): 1, ("check_range", "fact_sales", "quantity"): 1,
                     ("foreign_key", "fact_sales", "customer_key"): 1, ("not_null", "fact_sales", "tax_rate"): 1,
                     ("check_range", "dim_time", "day_of_week"): months, ("check_domain", "load_log", "status"): 14}


def test_damaged_stage_copies_are_found(spark, raw, wh):
    source, _ = source_as_of(raw, "2026-01-01")
    copies = read_stage(wh, 2)
    ids = [r[0] for r in copies["invoice_lines"].select("item_id").orderBy("item_id").limit(7).collect()]
    lines = copies["invoice_lines"].where(~F.col("item_id").isin(ids[:4]))
    copies["invoice_lines"] = lines.withColumn("discount_pct", F.when(F.col("item_id") == ids[5], F.lit(77)).otherwise(F.col("discount_pct")))
    copies["regions"] = copies["regions"].union(copies["regions"].limit(1).withColumn("region_id", F.lit(9999)))
    got = {r.table_name: r for r in compare(copies, source).collect()}
    r = got["invoice_lines"]
    assert (r.source_rows - r.stage_rows, r.missing_rows, r.surplus_rows, r.altered_rows) == (4, 4, 0, 1)
    assert (got["regions"].missing_rows, got["regions"].surplus_rows, got["regions"].altered_rows) == (0, 1, 0)
    assert not any(got["products"][c] for c in ("missing_rows", "surplus_rows", "altered_rows"))


def test_cube_equals_grouping_every_combination(spark, wh):
    s = star(wh)
    lines = reports.lines_enriched(s, ["year_label", "quarter_label", "month_year_key"], ["category_name", "subcategory_name"],
                                   ["customer_id", "country", "county", "city"]).withColumn("month", F.col("month_year_key").cast("string"))
    lines = lines.select(*cube.MEMBERS, "customer_id", "quantity", F.col("revenue_net").cast("double")).toPandas()
    want = {}
    for levels in product(range(4), range(3), range(4)):
        shown = pd.DataFrame({m: lines[m] if levels[h] >= least else "Total" for m, (h, least) in cube.MEMBERS.items()}, index=lines.index)
        grouped = pd.concat([shown, lines[["customer_id", "quantity", "revenue_net"]]], axis=1).groupby(list(cube.MEMBERS))
        for members, g in grouped.agg(n=("quantity", "size"), q=("quantity", "sum"), net=("revenue_net", "sum"), c=("customer_id", "nunique")).iterrows():
            want[(cube.TIME[levels[0]], cube.PRODUCT[levels[1]], cube.CUSTOMER[levels[2]], *members)] = (g.n, g.q, round(g.net, 2), g.c)
    got = {tuple(r[:11]): (r.lines, r.sasia, float(r.te_ardhura_neto), r.klientet) for r in cube.sales_cube(s).collect()}
    assert got == want


class KilledAt(dict):
    """Made up for the test: reading one table ends the load the way a kill does."""

    def __getitem__(self, table):
        if table == "invoices":
            raise KeyboardInterrupt
        return super().__getitem__(table)


def test_killed_stage_load_is_on_record_and_never_read(spark, raw, wh):
    state, _ = source_as_of(raw, "2026-01-01")
    with pytest.raises(KeyboardInterrupt):
        stage_load(wh, KilledAt(state))
    log = stage_log_published(wh.load_log())
    last = {r.table_name: (r.status, r.rows_loaded) for r in log.where("batch_id = 3").collect()}
    assert len(last) == 6 and last["invoices"] == ("RUNNING", 0)
    assert [s for s, _ in last.values()].count("SUCCESS") == 5
    assert {r.batch_id for r in log.where("published").collect()} == {1, 2}
    with pytest.raises(LookupError):
        read_stage(wh, 3)
    assert {r[0] for t in read_stage(wh).values() for r in t.select("_batch_id").distinct().collect()} == {2}
    assert wh.next_batch_id() == 4


def test_series_goes_on_where_it_stopped(spark, raw):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = dt.date(2024, 1, 1)
    etl_series(spark, raw, wh, first, dt.date(2024, 2, 1))
    loads = etl_series(spark, raw, wh, first, dt.date(2024, 3, 1)).orderBy("batch_id").collect()
    assert [(r.batch_id, r.as_of.month) for r in loads] == [(1, 1), (2, 2), (3, 3)]
    assert [r.fact_rows for r in loads] == [sum(r.lines_added for r in loads[:i]) for i in (1, 2, 3)]
    fact = star(wh)["fact_sales"]
    assert fact.count() == fact.select("item_id").distinct().count() == loads[-1].fact_rows
    assert loads[1].lines_added > 0 and star(wh)["dim_time"].agg(F.max("full_date")).first()[0] == dt.date(2026, 3, 1)


def test_series_prepares_its_sales_once(spark, raw):
    """Each load copies what the source held on its day, and reads no rows that came later."""
    more = {t: raw[t].union(raw[t].limit(5)) for t in ("invoices", "invoice_lines")}
    days = [dt.date(2024, 1, 10), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    sales = sales_by_load(more, repeated_sales(more), days[0], days[-1])
    for day in days:
        want, _ = source_as_of({**raw, **more}, day)
        for table, got in sales(day).items():
            audited = [rows(with_audit(table, t, 1, dt.datetime(2024, 1, 1))) for t in (got, want[table])]
            assert audited[0] and audited[0] == audited[1]
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "(_seen_by#" in plan.split("PartitionFilters")[1] and f"<= {day})" in plan.split("PartitionFilters")[1]


def test_item_index_tells_stored_lines(spark):
    ids = [1, 2, 8, 32767, 32768, 32769, 65536, 65537, 10**12, 10**12 + 5]
    frame = lambda some: spark.createDataFrame([(i,) for i in some], "item_id long")
    index = reduce(lambda a, b: a.union(b), (item_bitmaps(frame(ids[i::3])) for i in range(2)))
    assert sorted(r.item_id for r in without_stored(frame(ids + [3]), index).collect()) == sorted(ids[2::3] + [3])
    assert without_stored(frame(ids), index.limit(0)).count() == len(ids)


def test_tables_with_appended_rows_keep_all_columns(spark, data_dir, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, label: str(tmp_path / label))
    folder = f"{data_dir}/sf0.001"
    added = {"customers": jobs.synth_customers(spark, folder, n=20).count(), "products": jobs.products_insert_new(spark, folder).count()}
    for name, label in (("customers", "synth-customers"), ("products", "products-insert")):
        written = spark.read.parquet(str(tmp_path / label / name))
        assert added[name] > 0 and written.count() == raw[name].count() + added[name]
        assert raw[name].exceptAll(written.select(raw[name].columns)).isEmpty()
        assert written.where("created_at is null or updated_at is null").isEmpty()
