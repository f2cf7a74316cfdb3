"""The two load pipelines: first full load and incremental load.

etl_initial:      source as of T -> stage batch -> calendar -> product and
                  customer dimensions (version 1) -> fact (full build)
etl_incremental:  source as of T -> stage batch -> calendar extension ->
                  SCD2 on both dimensions -> fact append of unseen lines

Every step writes a new folder; nothing published is overwritten.  The new
state becomes visible with one manifest at the very end, so a run that stops
midway publishes nothing and the next run starts again from the last
published state.  Each step's written output is read back before the next
step uses it, which cuts lineage (executor loss never recomputes earlier
steps) and lets the planner see real file sizes for join planning.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions.calendar import calendar_rows, extend_calendar
from martforge.plans.dims import (CUSTOMER_DIM_COLUMNS, PRODUCT_DIM_COLUMNS,
                                  customer_dim_initial, customer_dim_scd2, product_dim_initial,
                                  product_dim_scd2)
from martforge.operators.scd2 import Scd2ConflictError
from martforge.plans.fact import (PARTITION_COLUMN, fact_incremental_rows, fact_initial_rows,
                                  fact_validate, item_bitmaps)
from martforge.plans.quarantine import value_check_failures
from martforge.plans.stage import sales_by_load, stage_load
from martforge.plans.warehouse import Warehouse, path_exists, write_text
from martforge.session import apply_job_conf
from martforge.sources.feeds import repeated_sales, source_as_of

LOG = logging.getLogger(__name__)
LAST_DIMENSION_SOURCE = "customers"      # in the order in which the stage is copied
STAR_TABLES = ["dim_time", "dim_product", "dim_customer", "fact_sales"]


@dataclass
class RunResult:
    batch_id: int
    counts: dict[str, dict] = field(default_factory=dict)
    validation: dict | None = None


def _secs(t0: float) -> Decimal:
    return Decimal(str(time.time() - t0)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _write_observed(df: DataFrame, path: str, partition_by: str | None = None,
                    key: str | None = None, old_max_key: int = 0,
                    history: bool = False) -> dict:
    """Write ``df`` and collect its counts from the same pass (a Spark
    ``Observation``): rows, largest key, and for dimension snapshots the rows
    this run opened (keyed above ``old_max_key``) as new / changed members,
    and closed rows that end before they start (same-day conflicts)."""
    obs = Observation(f"w_{abs(hash(path))}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if key:
        metrics.append(F.max(key).alias("max_key"))
    if history:
        opened = F.col(key) > F.lit(old_max_key)
        metrics += [F.count(F.when(opened & (F.col("dw_version") == 1), 1)).alias("new"),
                    F.count(F.when(opened & (F.col("dw_version") > 1), 1)).alias("changed"),
                    F.count(F.when(F.col("effective_to") < F.col("effective_from"), 1)).alias("inverted")]
    w = df.observe(obs, *metrics).write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    got = obs.get
    return {k: (int(v) if v is not None else 0) for k, v in got.items()}


def _check_conflicts(spark: SparkSession, path: str, natural: str, counts: dict) -> None:
    """A written (unpublished) snapshot with closed rows ending before they
    start means a key changed twice at one as_of: fail, listing the keys."""
    if counts.get("inverted"):
        bad = (spark.read.parquet(path).filter(F.col("effective_to") < F.col("effective_from"))
               .select(natural))
        raise Scd2ConflictError(bad)


def _entry(table, paths, counts, batch_id, as_of, rows=None, added=None):
    return dict(table_name=table, paths=paths, rows=counts["rows"] if rows is None else rows,
                added=counts["rows"] if added is None else added,
                max_key=counts.get("max_key", 0), batch_id=batch_id, as_of=str(as_of))


def _together(spark: SparkSession, *tasks) -> list:
    """Run independent steps at the same time: each leaves most of a cluster idle at its ends."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(t)) for t in tasks]]


class _Load:
    """The steps both loads share: staging, and writing one table after the other."""

    def __init__(self, raw: dict[str, DataFrame], wh: Warehouse, cutoff, as_of, repeated: dict[str, DataFrame] | None,
                 sales: dict[str, DataFrame] | None):
        self.wh, self.spark, self.as_of = wh, wh.spark, as_of
        apply_job_conf(self.spark)      # the fact is written by month without sorting it
        self.state, self.feed_quarantine = source_as_of(raw, cutoff, repeated or repeated_sales(raw))
        self.state |= sales or {}
        self.batch_id = wh.next_batch_id()
        self.stage: dict[str, DataFrame] = {}
        self.metrics: list[tuple] = []
        self.entries: list[dict] = []

    def stage_and_dimensions(self, *dimensions: Callable[[], DataFrame]) -> list[DataFrame]:
        """Copy the stage; the dimensions are built from its small tables while invoices and lines are copied."""
        ready: Future = Future()

        def copied(table: str, copy: DataFrame) -> None:
            self.stage[table] = copy
            if table == LAST_DIMENSION_SOURCE:
                ready.set_result(None)

        def stage() -> list[tuple]:
            try:
                return stage_load(self.wh, self.state, self.batch_id, copied=copied)[1]
            except BaseException as stopped:
                if not ready.done():
                    ready.set_exception(stopped)
                raise

        def when_ready(build: Callable[[], DataFrame]) -> DataFrame:
            ready.result()
            return build()

        quarantine = self.wh.path("quarantine", "feed", f"batch={self.batch_id}")
        log_rows, _, *built = _together(self.spark, stage, lambda: self.feed_quarantine.write.mode("overwrite").parquet(quarantine),
                                        *(partial(when_ready, d) for d in dimensions))
        self.loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.metrics += [(self.batch_id, i, f"stage_{r[2]}", r[3] or 0, 0, 0, 0, r[6]) for i, r in enumerate(log_rows, start=1)]
        return built

    def calendar(self, rows: DataFrame, old: dict | None) -> DataFrame:
        """``rows``: the dates to add to the calendar that ``old`` describes."""
        t0 = time.time()
        if old is not None and rows.isEmpty():
            self.entries.append({**old, "added": 0, "batch_id": self.batch_id, "as_of": str(self.as_of)})
            self.metrics.append((self.batch_id, 8, "dim_time", 0, 0, 0, 0, _secs(t0)))
            return self.wh.read("dim_time", old)
        path = self.wh.dim_path("dim_time", self.batch_id)
        whole = rows if old is None else self.wh.read("dim_time", old).unionByName(rows)
        counts = _write_observed(whole, path, key="time_key")
        added = counts["rows"] - (int(old["rows"]) if old else 0)
        self.entries.append(_entry("dim_time", [path], counts, self.batch_id, self.as_of, added=added))
        self.metrics.append((self.batch_id, 8, "dim_time", added, 0, 0, added, _secs(t0)))
        return self.spark.read.parquet(path)

    def dimension(self, step: int, table: str, natural: str, build, old: dict | None) -> DataFrame:
        """Write the snapshot that ``build`` makes; rows keyed above the old ones are those it opened."""
        t0 = time.time()
        path = self.wh.dim_path(table, self.batch_id)
        old_max = int(old["max_key"]) if old else 0
        counts = _write_observed(build(old_max), path, key=f"{table.removeprefix('dim_')}_key", old_max_key=old_max, history=True)
        _check_conflicts(self.spark, path, natural, counts)
        opened = counts["new"] + counts["changed"]
        self.entries.append(_entry(table, [path], counts, self.batch_id, self.as_of, added=opened))
        self.metrics.append((self.batch_id, step, table, opened, counts["new"], counts["changed"], 0, _secs(t0)))
        return self.spark.read.parquet(path)

    def fact(self, rows: DataFrame, old: dict | None) -> None:
        """Append ``rows`` and the index of their item ids."""
        t0, wh = time.time(), self.wh
        path = wh.fact_batch_path(self.batch_id)
        counts = _write_observed(rows, path, PARTITION_COLUMN, key="sale_item_key")
        paths, total = [], counts["rows"]
        if old:
            paths, total = list(old["paths"]), int(old["rows"]) + total
            counts["max_key"] = max(counts.get("max_key", 0), int(old["max_key"]))
        if counts["rows"]:
            paths.append(path)
            written = self.spark.read.schema("item_id long").parquet(path)
            item_bitmaps(written).write.mode("overwrite").parquet(wh.item_index_path(self.batch_id))
        self.entries.append(_entry("fact_sales", paths or [path], counts, self.batch_id, self.as_of, rows=total, added=counts["rows"]))
        self.metrics.append((self.batch_id, 11, "fact_sales", counts["rows"], 0, 0, 0, _secs(t0)))

    def finish(self, dims: list[DataFrame], fact_rows, old_fact: dict | None) -> RunResult:
        """Validate the lines against the new dimensions, load those that pass, and publish it all at once."""
        lines = (self.stage["invoice_lines"], self.stage["invoices"], *dims)
        failures = value_check_failures(self.stage["invoice_lines"])
        validation, _, _ = _together(
            self.spark,
            lambda: fact_validate(*lines).first().asDict(),
            lambda: failures.write.mode("overwrite").parquet(self.wh.path("quarantine", "lines", f"batch={self.batch_id}")),
            lambda: self.fact(fact_rows(*lines, batch_id=self.batch_id, loaded_at=self.loaded_at), old_fact))
        write_text(self.spark, self.wh.path("validation", f"{self.batch_id:09d}.json"), json.dumps(validation))
        LOG.info("load %s: %s", self.batch_id, validation)
        self.wh.append_metrics(sorted(self.metrics))
        self.wh.publish(self.entries)
        return RunResult(self.batch_id, {e["table_name"]: e for e in self.entries}, validation)


def etl_initial(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse,
                cutoff="2024-01-01", as_of="2024-01-01",
                calendar_start="2023-01-01", calendar_end="2025-12-31",
                repeated: dict[str, DataFrame] | None = None, sales: dict[str, DataFrame] | None = None) -> RunResult:
    """First full load; replaces any earlier star (a fresh set of snapshots).

    A caller that loads the same source several times passes its ``repeated_sales``, and the
    invoices and lines at the cutoff as ``sales`` if it has them already."""
    load = _Load(raw, wh, cutoff, as_of, repeated, sales)
    stage = load.stage
    dims = load.stage_and_dimensions(
        lambda: load.calendar(calendar_rows(spark, calendar_start, calendar_end), None),
        lambda: load.dimension(9, "dim_product", "product_id", lambda _: product_dim_initial(
            stage["products"], stage["subcategories"], stage["categories"], as_of), None),
        lambda: load.dimension(10, "dim_customer", "customer_id", lambda _: customer_dim_initial(
            stage["customers"], stage["regions"], as_of), None))
    return load.finish(dims, fact_initial_rows, None)


def etl_incremental(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse,
                    cutoff="2026-01-01", as_of="2026-01-01",
                    calendar_end="2027-12-31", repeated: dict[str, DataFrame] | None = None,
                    sales: dict[str, DataFrame] | None = None) -> RunResult:
    """Incremental load on top of the last published state."""
    old = wh.manifest()
    if old is None:
        raise LookupError("no published star: run etl_initial first")
    load = _Load(raw, wh, cutoff, as_of, repeated, sales)
    stage = load.stage

    def products(start_key):
        return product_dim_scd2(wh.read("dim_product", old["dim_product"]), stage["products"], stage["subcategories"],
                                stage["categories"], as_of, check_conflicts=False,
                                start_key=start_key).dimension.select(*PRODUCT_DIM_COLUMNS)

    def customers(start_key):
        return customer_dim_scd2(wh.read("dim_customer", old["dim_customer"]), stage["customers"], stage["regions"],
                                 as_of, check_conflicts=False,
                                 start_key=start_key).dimension.select(*CUSTOMER_DIM_COLUMNS)

    dims = load.stage_and_dimensions(
        lambda: load.calendar(extend_calendar(spark, wh.read("dim_time", old["dim_time"]), calendar_end), old["dim_time"]),
        lambda: load.dimension(9, "dim_product", "product_id", products, old["dim_product"]),
        lambda: load.dimension(10, "dim_customer", "customer_id", customers, old["dim_customer"]))
    fact = old["fact_sales"]
    rows = partial(fact_incremental_rows, item_index(wh, fact), start_key=int(fact["max_key"]))
    return load.finish(dims, rows, fact)


def item_index(wh: Warehouse, fact: dict) -> DataFrame:
    """The item ids in the fact batches of a manifest entry, as bitmaps."""
    paths = [p for p in (wh.item_index_path(int(b.rsplit("=", 1)[1])) for b in fact["paths"]) if path_exists(wh.spark, p)]
    schema = "id_range long, ids binary"
    return wh.spark.read.schema(schema).parquet(*paths) if paths else wh.spark.createDataFrame([], schema)


def etl_series(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, first: dt.date, last: dt.date,
               calendar_start="2023-01-01", calendar_end="2025-12-31", calendar_ahead: int = 730) -> DataFrame:
    """The first load at ``first`` and an incremental one at the first of every month up to ``last``.

    Each load is published before the next begins, and a stopped series goes on after the last
    published load. Returns what each load of the series added."""
    day = first
    published = wh.manifest()
    done = dt.date.fromisoformat(published["fact_sales"]["as_of"]) if published else None
    repeated = repeated_sales(raw)
    sales = sales_by_load(raw, repeated, first, last)
    while day <= last:
        if done is None:
            etl_initial(spark, raw, wh, day, day, calendar_start, calendar_end, repeated, sales(day))
            done = day
        elif day > done:
            etl_incremental(spark, raw, wh, day, day, day + dt.timedelta(days=calendar_ahead), repeated, sales(day))
        day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return series_report(wh)


def series_report(wh: Warehouse) -> DataFrame:
    """Per published load: versions opened, lines added and fact rows afterwards."""
    loads = wh.spark.createDataFrame(
        [(int(m["fact_sales"]["batch_id"]), dt.date.fromisoformat(m["fact_sales"]["as_of"]), int(m["fact_sales"]["rows"]))
         for m in wh.manifests()], "batch_id bigint, as_of date, fact_rows bigint")
    steps = wh.run_metrics().groupBy("batch_id").agg(*(
        F.sum(F.when(F.col("step") == step, F.col(column))).cast("bigint").alias(name) for name, step, column in [
            ("products_new", "dim_product", "new_members"), ("products_changed", "dim_product", "changed_members"),
            ("customers_new", "dim_customer", "new_members"), ("customers_changed", "dim_customer", "changed_members"),
            ("lines_added", "fact_sales", "rows_written")]))
    return loads.join(steps, "batch_id").select(
        "batch_id", "as_of", "products_new", "products_changed", "customers_new", "customers_changed", "lines_added", "fact_rows")


def star(wh: Warehouse) -> dict[str, DataFrame]:
    """The published star: dim_time, dim_product, dim_customer, fact_sales."""
    return {t: wh.read(t) for t in STAR_TABLES}


def counts_frame(spark: SparkSession, result: RunResult, with_added: bool) -> DataFrame:
    rows = [(t, int(result.counts[t]["rows"])) + ((int(result.counts[t]["added"]),) if with_added else ())
            for t in STAR_TABLES]
    schema = "table_name string, rows bigint" + (", added bigint" if with_added else "")
    return spark.createDataFrame(rows, schema)
