"""Named jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the delivered tables (one Parquet dataset per table).
Reports over the star read the star that the two load pipelines publish
(first load at 2024-01-01, incremental load at 2026-01-01).  That star is
built once per source folder and code version below the session's shared
folder (``spark.checkpoint.dir``) and then read by every report; a build that
stopped midway resumes from its last published step.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import breakdowns as B
from martforge.plans import quality as Q
from martforge.plans import reports as R
from martforge.plans import source_reports as S
from martforge.plans.baskets import products_bought_together as _bought_together
from martforge.plans.constraints import constraint_violations
from martforge.plans.cube import sales_cube as _sales_cube
from martforge.plans.customer_duplicates import customer_duplicates as _customer_duplicates
from martforge.plans.dims import CUSTOMER_SCD2, PRODUCT_SCD2, customer_source, product_source
from martforge.plans.domain_repair import repair_domains
from martforge.plans.fact import FACT_COLUMNS, fact_validate as _fact_validate
from martforge.plans.forecast import demand_forecast as _demand_forecast
from martforge.plans.pipeline import STAR_TABLES, counts_frame, etl_incremental as _etl_incremental
from martforge.plans.pipeline import etl_initial as _etl_initial, etl_series
from martforge.plans.point_in_time import fact_point_in_time, loadable_lines
from martforge.plans.price_effect import price_change_effect as _price_change_effect
from martforge.plans.quarantine import quarantine_lines as _quarantine_lines
from martforge.plans.recommendations import product_recommendations as _product_recommendations
from martforge.plans.reload import LOAD_COLUMNS, differing_rows, rebuild_preview
from martforge.plans.replay import (customer_dim_replay as _customer_replay,
                                    product_dim_replay as _product_replay, same_day_conflicts)
from martforge.plans.stage_check import stage_vs_source
from martforge.plans.stage import audit_stage_log as _audit, hash_diff as _hash_diff
from martforge.plans.stage import read_stage, row_hashes, stage_load as _stage_load
from martforge.plans.synth import synth_customers as _synth_customers
from martforge.plans.synth import synth_sales as _synth_sales
from martforge.plans.views import REPORT_VIEWS, register_report_views
from martforge.plans.warehouse import Warehouse
from martforge.session import apply_job_conf, new_run_dir, shared_root
from martforge.sources import feeds
from martforge.sources.tables import once_by_key, read_sources
from martforge.streaming.fact_stream import FactStream, read_line_stream

FIRST_LOAD = "2024-01-01"
SECOND_LOAD = "2026-01-01"
CALENDAR_START, CALENDAR_END, CALENDAR_EXTEND_TO = "2023-01-01", "2025-12-31", "2027-12-31"


def _code_version() -> str:
    h = hashlib.sha1()
    base = os.path.dirname(__file__)
    for dirpath, _, files in sorted(os.walk(base)):
        if os.path.basename(dirpath) == "llm":      # the corpus operators have no part in the star
            continue
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:12]


_CODE_VERSION = _code_version()


def _raw(spark: SparkSession, source_dir: str):
    apply_job_conf(spark)
    return read_sources(spark, source_dir)


def _source_files(spark: SparkSession, source_dir: str) -> list[str]:
    """Path, length and modification time of every file below ``source_dir``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def star_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The published star after both loads for ``source_dir``, built if absent or if a source file changed."""
    raw = _raw(spark, source_dir)
    key = hashlib.sha1("|".join([*_source_files(spark, source_dir), _CODE_VERSION]).encode()).hexdigest()[:16]
    wh = Warehouse(spark, f"{shared_root(spark)}/star-{key}")
    m = wh.manifest()
    loaded = int(next(iter(m.values()))["seq"]) if m else 0
    if loaded < 2:
        repeated = feeds.repeated_sales(raw)
        if loaded < 1:
            _etl_initial(spark, raw, wh, FIRST_LOAD, FIRST_LOAD, CALENDAR_START, CALENDAR_END, repeated)
        _etl_incremental(spark, raw, wh, SECOND_LOAD, SECOND_LOAD, CALENDAR_EXTEND_TO, repeated)
    return wh


def _star(spark, source_dir):
    wh = star_warehouse(spark, source_dir)
    return {t: wh.read(t) for t in ["dim_time", "dim_product", "dim_customer", "fact_sales"]}


def _batch(wh: Warehouse, seq: int | None = None) -> int:
    """The batch of the newest (or the given) published load; a stopped load leaves a gap."""
    return int(wh.manifest(seq)["fact_sales"]["batch_id"])


def _first_star(spark, source_dir) -> dict[str, DataFrame]:
    """The star as published by the first load (manifest 1)."""
    wh = star_warehouse(spark, source_dir)
    m = wh.manifest(seq=1)
    out = {}
    for t, e in m.items():
        out[t] = wh.read(t, entry=e)
    return out


# ---------------------------------------------------------------- sources
def line_measures(spark, source_dir):
    return S.line_measures_report(_raw(spark, source_dir)["invoice_lines"])


def invoice_totals_from_lines(spark, source_dir):
    raw = _raw(spark, source_dir)
    return S.invoice_totals_from_lines(raw["invoices"], raw["invoice_lines"])


def product_pricing_attributes(spark, source_dir):
    return S.product_pricing_attributes(_raw(spark, source_dir)["products"])


def customer_age_tenure(spark, source_dir, as_of=FIRST_LOAD):
    return S.customer_age_tenure(_raw(spark, source_dir)["customers"], as_of)


def table_row_counts(spark, source_dir):
    return S.table_row_counts(_raw(spark, source_dir))


def late_line_arrivals(spark, source_dir):
    raw = _raw(spark, source_dir)
    return S.late_line_arrivals(raw["invoices"], raw["invoice_lines"])


def basket_size_distribution(spark, source_dir):
    raw = _raw(spark, source_dir)
    return S.basket_size_distribution(raw["invoices"], raw["invoice_lines"])


def monthly_active_customers_approx(spark, source_dir):
    return S.monthly_active_customers_approx(_raw(spark, source_dir)["invoices"])


def feed_name_resolution(spark, source_dir):
    raw = _raw(spark, source_dir)
    return feeds.feed_name_resolution(raw["product_updates"], raw["categories"], raw["subcategories"])


def _written(spark, df: DataFrame, label: str, name: str) -> DataFrame:
    """Write ``df`` into a fresh run folder and return the written table."""
    path = f"{new_run_dir(spark, label)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def products_upsert(spark, source_dir, cutoff=SECOND_LOAD):
    """Writes the merged products table and the quarantined feed rows;
    returns the merged table."""
    raw = _raw(spark, source_dir)
    state, quarantine = feeds.products_upsert(raw["products"], raw["product_updates"],
                                              raw["categories"], raw["subcategories"], cutoff)
    out = new_run_dir(spark, "products-upsert")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine_feed")
    state.select(*feeds.PRODUCT_STATE_COLUMNS).write.mode("overwrite").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/products")


def customers_upsert(spark, source_dir, cutoff=SECOND_LOAD):
    """Writes the merged customers table; returns it."""
    raw = _raw(spark, source_dir)
    return _written(spark, feeds.customers_upsert(raw["customers"], raw["customer_updates"], cutoff),
                    "customers-upsert", "customers")


def products_insert_new(spark, source_dir, cutoff=SECOND_LOAD):
    """Writes the products table with the inserted rows appended (existing rows
    untouched); returns the inserted rows."""
    raw = _raw(spark, source_dir)
    inserted = feeds.products_insert_new(raw["products"], raw["product_updates"], raw["categories"],
                                         raw["subcategories"], cutoff)
    out = new_run_dir(spark, "products-insert")
    inserted.write.mode("overwrite").parquet(f"{out}/inserted")
    added = spark.read.parquet(f"{out}/inserted")
    (raw["products"]
     .unionByName(added.withColumn("created_at", F.col("updated_at"))).write.mode("overwrite").parquet(f"{out}/products"))
    return added


def product_price_history(spark, source_dir):
    raw = _raw(spark, source_dir)
    return feeds.product_price_history(raw["products"], raw["product_updates"])


def price_change_effect(spark, source_dir):
    raw = _raw(spark, source_dir)
    return _price_change_effect(raw["products"], raw["product_updates"], raw["invoices"], raw["invoice_lines"])


def customer_duplicates(spark, source_dir, cutoff=SECOND_LOAD):
    """Writes the mapping from customer to master; returns it."""
    raw = _raw(spark, source_dir)
    customers = feeds.customers_upsert(raw["customers"], raw["customer_updates"], cutoff)
    return _written(spark, _customer_duplicates(customers), "customer-duplicates", "customer_master")


def source_as_of(spark, source_dir, cutoff=FIRST_LOAD):
    """Writes the seven source tables as of the cutoff (and the quarantined
    feed rows) into a fresh run folder; returns their row counts."""
    raw = _raw(spark, source_dir)
    state, quarantine = feeds.source_as_of(raw, cutoff)
    out = new_run_dir(spark, "source-as-of")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine_feed")
    parts = []
    for name, df in state.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        parts.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def stage_row_hash(spark, source_dir, cutoff=FIRST_LOAD):
    state, _ = feeds.source_as_of(_raw(spark, source_dir), cutoff)
    return row_hashes(state)


def hash_diff(spark, source_dir, old_cutoff=FIRST_LOAD, new_cutoff=SECOND_LOAD):
    raw = _raw(spark, source_dir)
    old, _ = feeds.source_as_of(raw, old_cutoff)
    new, _ = feeds.source_as_of(raw, new_cutoff)
    return _hash_diff(row_hashes(old), row_hashes(new))


def stage_load(spark, source_dir, cutoff=FIRST_LOAD):
    """Stages the source as of the cutoff into a fresh warehouse; returns the
    batch's log rows."""
    raw = _raw(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "stage"))
    state, _ = feeds.source_as_of(raw, cutoff)
    batch_id, _ = _stage_load(wh, state)
    return _audit(wh.load_log().filter(F.col("batch_id") == batch_id))


def quarantine_lines(spark, source_dir):
    """Writes the quarantine table; returns it."""
    raw = _raw(spark, source_dir)
    q = _quarantine_lines(once_by_key(raw["invoice_lines"], "invoice_lines"), raw["invoices"],
                          raw["products"], raw["product_updates"])
    return _written(spark, q, "quarantine", "quarantine_lines")


# ------------------------------------------------------------- data quality
def dq_not_null(spark, source_dir):
    return Q.dq_not_null(_raw(spark, source_dir))


def dq_primary_key(spark, source_dir):
    return Q.dq_primary_key(_raw(spark, source_dir))


def dq_unique(spark, source_dir):
    return Q.dq_unique(_raw(spark, source_dir))


def dq_foreign_key(spark, source_dir):
    return Q.dq_foreign_key(_raw(spark, source_dir))


def dq_check_range(spark, source_dir):
    return Q.dq_check_range(_raw(spark, source_dir))


def dq_check_domain(spark, source_dir):
    return Q.dq_check_domain(_raw(spark, source_dir))


def dq_string_length(spark, source_dir):
    return Q.dq_string_length(_raw(spark, source_dir))


def dq_constraint_report(spark, source_dir):
    return Q.dq_constraint_report(_raw(spark, source_dir))


def dq_warehouse_constraints(spark, source_dir):
    """Every rule the warehouse declares, on the star and load log after both loads."""
    return constraint_violations({**_star(spark, source_dir), "load_log": star_warehouse(spark, source_dir).load_log()})


def dq_stage_vs_source(spark, source_dir):
    """The stage copies of both loads against the source as of their cutoffs."""
    wh = star_warehouse(spark, source_dir)
    return stage_vs_source(wh, _raw(spark, source_dir), {_batch(wh, 1): FIRST_LOAD, _batch(wh): SECOND_LOAD})


def domain_value_repair(spark, source_dir):
    """Writes customers and invoices with repaired values; returns the report of all values that were not allowed."""
    tables, report = repair_domains(_raw(spark, source_dir))
    out = new_run_dir(spark, "domain-repair")
    for name, rows in tables.items():
        rows.write.parquet(f"{out}/{name}")
    return report


def dq_header_vs_lines(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.dq_header_vs_lines(raw["invoices"], raw["invoice_lines"])


def dq_scd2_history(spark, source_dir):
    from martforge.operators.quality import scd2_history_checks
    star = _star(spark, source_dir)
    return (scd2_history_checks(star["dim_product"], "product", "product_id")
            .unionByName(scd2_history_checks(star["dim_customer"], "customer", "customer_id")))


def dq_fact_coverage(spark, source_dir):
    wh = star_warehouse(spark, source_dir)
    stage = read_stage(wh, _batch(wh))
    star = {t: wh.read(t) for t in ["dim_time", "dim_product", "dim_customer", "fact_sales"]}
    return Q.dq_fact_coverage(spark, stage["invoice_lines"], stage["invoices"], star)


def fact_validate(spark, source_dir):
    wh = star_warehouse(spark, source_dir)
    stage = read_stage(wh, _batch(wh, 1))
    s = _first_star(spark, source_dir)
    return _fact_validate(stage["invoice_lines"], stage["invoices"], s["dim_time"],
                          s["dim_product"], s["dim_customer"])


# ------------------------------------------------------------ dimensions, fact
def product_dim_initial(spark, source_dir):
    """The product dimension of the first load, which replaces it together with the fact."""
    return _first_star(spark, source_dir)["dim_product"]


def customer_dim_initial(spark, source_dir):
    """The customer dimension of the first load, which replaces it together with the fact."""
    return _first_star(spark, source_dir)["dim_customer"]


def product_dim_scd2(spark, source_dir):
    """The product dimension after the SCD2 run of the incremental load."""
    d = _star(spark, source_dir)["dim_product"]
    return d.select("product_key", "product_id", "category_name", "subcategory_name", "product_code",
                    "product_name", "unit_price", "cost_price", "unit_of_measure", "price_band",
                    "gross_margin_pct", "effective_from", "effective_to", "is_current", "dw_version")


def customer_dim_scd2(spark, source_dir):
    """The customer dimension after the SCD2 run of the incremental load."""
    d = _star(spark, source_dir)["dim_customer"]
    return d.select("customer_key", "customer_id", "country", "county", "city", "customer_name",
                    "email", "age_group", "tenure_years", "effective_from", "effective_to",
                    "is_current", "dw_version")


def _products_over_time(raw, until="9999-12-31"):
    state, _ = feeds.source_as_of(raw, FIRST_LOAD)
    return _product_replay(state["products"], raw["product_updates"], raw["categories"],
                           raw["subcategories"], FIRST_LOAD, until)


def _customers_over_time(raw, until="9999-12-31"):
    state, _ = feeds.source_as_of(raw, FIRST_LOAD)
    return _customer_replay(state["customers"], raw["customer_updates"], raw["regions"], FIRST_LOAD, until)


def product_dim_replay(spark, source_dir):
    p = _products_over_time(_raw(spark, source_dir))
    return p.select("product_key", "product_id", "category_id", "category_name", "subcategory_id",
                    "subcategory_name", "product_code", "product_name", "unit_price", "cost_price",
                    "price_band", "gross_margin_pct", "effective_from", "effective_to", "is_current",
                    "dw_version")


def customer_dim_replay(spark, source_dir):
    c = _customers_over_time(_raw(spark, source_dir))
    return c.select("customer_key", "customer_id", "city", "county", "customer_name",
                    "effective_from", "effective_to", "is_current", "dw_version")


def scd2_same_day_conflicts(spark, source_dir, day=FIRST_LOAD):
    """Replay both dimensions up to and including ``day`` and check a planned
    second run at that day whose source is the state at the next load."""
    raw = _raw(spark, source_dir)
    until = str(dt.date.fromisoformat(day) + dt.timedelta(days=1))
    p, c = _products_over_time(raw, until), _customers_over_time(raw, until)
    later, _ = feeds.source_as_of(raw, SECOND_LOAD)
    psrc = product_source(later["products"], later["subcategories"], later["categories"])
    csrc = customer_source(later["customers"], later["regions"], day)
    return (same_day_conflicts(p, psrc, PRODUCT_SCD2, day, "product")
            .unionByName(same_day_conflicts(c, csrc, CUSTOMER_SCD2, day, "customer")))


def fact_sales_initial(spark, source_dir):
    return _first_star(spark, source_dir)["fact_sales"].select(*FACT_COLUMNS)


def fact_sales_incremental(spark, source_dir):
    wh = star_warehouse(spark, source_dir)
    return wh.read("fact_sales").filter(F.col("batch_id") == _batch(wh)).select(*FACT_COLUMNS)


def fact_sales_stream(spark, source_dir):
    """Streams invoice_lines into the fact against the first load's
    dimensions; returns the stream's stored rows after all input is processed."""
    raw = _raw(spark, source_dir)
    s = _first_star(spark, source_dir)
    out = new_run_dir(spark, "fact-stream")
    job = FactStream(spark, once_by_key(raw["invoices"], "invoices"), s["dim_time"],
                     s["dim_product"], s["dim_customer"], out)
    lines = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/invoice_lines.parquet")
    store = lines.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A table is one file or a folder of part files.
    src = (read_line_stream(spark, str(lines)) if store.getFileStatus(lines).isDirectory()
           else read_line_stream(spark, source_dir, "invoice_lines.parquet"))
    job.run(src, f"{out}/_checkpoint")
    return job.result()


def fact_sales_point_in_time(spark, source_dir):
    raw = _raw(spark, source_dir)
    p, c = _products_over_time(raw), _customers_over_time(raw)
    s = _first_star(spark, source_dir)
    lines = loadable_lines(once_by_key(raw["invoice_lines"], "invoice_lines"),
                           once_by_key(raw["invoices"], "invoices"), s["dim_time"],
                           s["dim_product"], s["dim_customer"])
    return fact_point_in_time(lines, p, c)


def etl_initial(spark, source_dir):
    """Runs the first full load into a fresh warehouse, registers the reports
    as views over the published star; returns row counts."""
    wh = Warehouse(spark, new_run_dir(spark, "etl"))
    res = _etl_initial(spark, _raw(spark, source_dir), wh, FIRST_LOAD, FIRST_LOAD,
                       CALENDAR_START, CALENDAR_END)
    register_report_views(wh)
    return counts_frame(spark, res, with_added=False)


def report_views(spark, source_dir):
    """Registers the report views once, after the first load, and reads them before
    and after the incremental load; returns their row counts and whether they changed."""
    raw = _raw(spark, source_dir)
    repeated = feeds.repeated_sales(raw)
    wh = Warehouse(spark, new_run_dir(spark, "views"))
    _etl_initial(spark, raw, wh, FIRST_LOAD, FIRST_LOAD, CALENDAR_START, CALENDAR_END, repeated)
    names = register_report_views(wh)

    def reading(when: str) -> DataFrame:
        """Rows of each view and a sum of their hashes, which does not depend on their order."""
        parts = [spark.table(v).select(F.lit(v.split(".")[1]).alias("view_name"), F.xxhash64(F.struct("*")).alias("h")) for v in names]
        seen = functools.reduce(DataFrame.unionByName, parts)
        seen = seen.groupBy("view_name").agg(F.count("*").alias(f"rows_{when}"), F.sum(F.col("h").cast("decimal(38,0)")).alias(f"sum_{when}"))
        return _written(spark, seen, "view-reading", when)

    before = reading("initial")
    _etl_incremental(spark, raw, wh, SECOND_LOAD, SECOND_LOAD, CALENDAR_EXTEND_TO, repeated)
    after = reading("incremental")
    reports = spark.createDataFrame([(v, report) for v, (report, _) in REPORT_VIEWS.items()], "view_name string, report string")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (reports.join(before, "view_name", "left").join(after, "view_name", "left")
            .select("view_name", "report", none("rows_initial"), none("rows_incremental"),
                    (~F.col("sum_initial").eqNullSafe(F.col("sum_incremental"))
                     | ~F.col("rows_initial").eqNullSafe(F.col("rows_incremental"))).alias("changed")))


def etl_monthly_loads(spark, source_dir, last=SECOND_LOAD):
    """Runs the first load and one incremental load a month up to ``last``."""
    wh = Warehouse(spark, new_run_dir(spark, "monthly"))
    return etl_series(spark, _raw(spark, source_dir), wh, dt.date.fromisoformat(FIRST_LOAD), dt.date.fromisoformat(last),
                      CALENDAR_START, CALENDAR_END)


def etl_incremental(spark, source_dir):
    """Runs the first and the incremental load into a fresh warehouse;
    returns the incremental run's row counts."""
    raw = _raw(spark, source_dir)
    repeated = feeds.repeated_sales(raw)
    wh = Warehouse(spark, new_run_dir(spark, "etl"))
    _etl_initial(spark, raw, wh, FIRST_LOAD, FIRST_LOAD, CALENDAR_START, CALENDAR_END, repeated)
    res = _etl_incremental(spark, raw, wh, SECOND_LOAD, SECOND_LOAD, CALENDAR_EXTEND_TO, repeated)
    return counts_frame(spark, res, with_added=True)


def etl_rebuild_preview(spark, source_dir):
    """What a first load of the newest stage batch would change in the published fact."""
    wh = star_warehouse(spark, source_dir)
    return rebuild_preview(wh.read("fact_sales"), read_stage(wh, _batch(wh)), SECOND_LOAD, CALENDAR_START, CALENDAR_END)


def etl_undo_load(spark, source_dir):
    """Runs both loads, takes the second back and runs it again; returns the size of each
    table after every step and how many rows the undone and the repeated state have wrong."""
    raw = _raw(spark, source_dir)
    repeated = feeds.repeated_sales(raw)
    wh = Warehouse(spark, new_run_dir(spark, "undo"))
    states = []

    def keep_state() -> None:
        states.append({t: wh.read(t) for t in STAR_TABLES})

    _etl_initial(spark, raw, wh, FIRST_LOAD, FIRST_LOAD, CALENDAR_START, CALENDAR_END, repeated)
    keep_state()
    _etl_incremental(spark, raw, wh, SECOND_LOAD, SECOND_LOAD, CALENDAR_EXTEND_TO, repeated)
    keep_state()
    wh.undo_load()
    keep_state()
    _etl_incremental(spark, raw, wh, SECOND_LOAD, SECOND_LOAD, CALENDAR_EXTEND_TO, repeated)
    keep_state()
    rows = []
    for t in STAR_TABLES:
        initial, loaded, undone, reloaded = (s[t] for s in states)
        rows.append((t, *(s[t].count() for s in states), differing_rows(initial, undone),
                     differing_rows(loaded.drop(*LOAD_COLUMNS), reloaded.drop(*LOAD_COLUMNS))))
    return spark.createDataFrame(rows, "table_name string, rows_initial bigint, rows_loaded bigint, rows_undone bigint, "
                                       "rows_reloaded bigint, differing_undone bigint, differing_reloaded bigint")


def etl_run_metrics(spark, source_dir):
    wh = star_warehouse(spark, source_dir)
    return (wh.run_metrics().orderBy("batch_id", "step_no")
            .select("batch_id", "step", "rows_written", "new_members", "changed_members",
                    "generated", "seconds"))


def audit_stage_log(spark, source_dir):
    return _audit(star_warehouse(spark, source_dir).load_log())


def synth_customers(spark, source_dir, n=1000, seed=42):
    """Writes customers with the stand-in rows appended where absent; returns
    the added rows."""
    raw = _raw(spark, source_dir)
    out = new_run_dir(spark, "synth-customers")
    _synth_customers(spark, raw["customers"], raw["regions"], n, seed).write.mode("overwrite").parquet(
        f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")
    (raw["customers"].unionByName(added.withColumns({"created_at": now, "updated_at": now}), allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{out}/customers"))
    return added


def synth_sales(spark, source_dir, n=1000, seed=42):
    """Stand-in invoice lines (with their invoices' header totals joined on)."""
    raw = _raw(spark, source_dir)
    invoices, lines = _synth_sales(spark, raw["products"], raw["customers"], n, seed)
    return lines.join(invoices.select("sale_id", "sale_code", "customer_id", "sale_date",
                                      "grand_total"), "sale_id")


# ----------------------------------------------------------------- reports
def sales_cube(spark, source_dir):
    """Writes the cube; returns the written table."""
    return _written(spark, _sales_cube(_star(spark, source_dir)), "cube", "sales_cube")


def demand_forecast(spark, source_dir):
    return _demand_forecast(_star(spark, source_dir))


def products_bought_together(spark, source_dir):
    raw = _raw(spark, source_dir)
    return _bought_together(raw["invoices"], raw["invoice_lines"])


def product_recommendations(spark, source_dir, cutoff="2025-07-01"):
    raw = _raw(spark, source_dir)
    products, _ = feeds.products_upsert(raw["products"], raw["product_updates"], raw["categories"], raw["subcategories"], cutoff)
    return _product_recommendations(raw["invoices"], raw["invoice_lines"], products, cutoff)


def revenue_by_year_category(spark, source_dir):
    return R.revenue_by_year_category(_star(spark, source_dir))


def top_products_by_profit(spark, source_dir):
    return R.top_products_by_profit(_star(spark, source_dir))


def monthly_trend(spark, source_dir):
    return R.monthly_trend(_star(spark, source_dir))


def geographic_performance(spark, source_dir):
    return R.geographic_performance(_star(spark, source_dir))


def quarterly_yoy(spark, source_dir):
    return R.quarterly_yoy(_star(spark, source_dir))


def product_month_pivot(spark, source_dir):
    return R.product_month_pivot(_star(spark, source_dir))


def product_month_pivot_quarter_sums(spark, source_dir):
    return R.product_month_pivot_quarter_sums(_star(spark, source_dir))


def pareto_customers(spark, source_dir):
    return R.pareto_customers(_star(spark, source_dir))


def pareto_segment_summary(spark, source_dir):
    return R.pareto_segment_summary(R.pareto_customers(_star(spark, source_dir)))


def category_revenue_share(spark, source_dir):
    return B.category_revenue_share(_star(spark, source_dir))


def price_band_sales(spark, source_dir):
    return B.price_band_sales(_star(spark, source_dir))


def customer_segment_mix(spark, source_dir):
    return B.customer_segment_mix(_star(spark, source_dir))


def line_value_quantiles_approx(spark, source_dir):
    return B.line_value_quantiles_approx(_star(spark, source_dir))


def top_customers_per_city(spark, source_dir):
    return B.top_customers_per_city(_star(spark, source_dir))


def sales_by_day_type(spark, source_dir):
    return B.sales_by_day_type(_star(spark, source_dir))


def channel_payment_monthly(spark, source_dir):
    return B.channel_payment_monthly(_star(spark, source_dir))


def customer_purchase_summary(spark, source_dir):
    return B.customer_purchase_summary(_star(spark, source_dir))


def product_version_performance(spark, source_dir):
    return B.product_version_performance(_star(spark, source_dir))


def customer_moves(spark, source_dir):
    return B.customer_moves(_star(spark, source_dir)["dim_customer"])


def revenue_by_region_month(spark, source_dir):
    return B.revenue_by_region_month(_star(spark, source_dir))


def customer_cohort_revenue(spark, source_dir):
    raw = _raw(spark, source_dir)
    customers = feeds.customers_upsert(raw["customers"], raw["customer_updates"], SECOND_LOAD)
    return B.customer_cohort_revenue(_star(spark, source_dir), customers)
