"""Stage layer: full refresh of the seven source tables with audit columns.

Each table of the source state is copied whole into the batch's folder with
``_batch_id``, ``_loaded_at`` and ``_row_hash``; invoices lose their free-text
notes.  A copy is logged as RUNNING before it starts and as SUCCESS, with its
rows and times, when it ends; a load that is killed leaves the RUNNING row.  A
failing copy is logged FAILED with its error, later tables are not copied and
the error is raised.  Only a batch whose copies all succeeded is published, and
readers refuse any other.  Row counts come from a Spark ``Observation`` on the
write itself, so no second pass is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martforge.functions.hashing import ROW_HASH_SPEC, row_hash, row_id
from martforge.plans.warehouse import LOG_SCHEMA, Warehouse
from martforge.session import new_run_dir
from martforge.sources.feeds import date_lit, ts_lit
from martforge.sources.schemas import SOURCE_MODEL_TABLES
from martforge.sources.tables import once_by_key, without_repeated

# Copy order: parents before children.
STAGE_ORDER = list(SOURCE_MODEL_TABLES)


class StageLoadError(RuntimeError):
    pass


def stage_columns(table: str, df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "_row_hash" and not (table == "invoices" and c == "notes")]


def with_audit(table: str, df: DataFrame, batch_id: int, loaded_at: dt.datetime) -> DataFrame:
    """``df`` with the audit columns; a ``_row_hash`` that it has already is kept."""
    return df.select(*stage_columns(table, df),
                     F.lit(batch_id).cast("bigint").alias("_batch_id"),
                     F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("_loaded_at"),
                     F.col("_row_hash") if "_row_hash" in df.columns else row_hash(table).alias("_row_hash"))


def sales_by_load(raw: dict[str, DataFrame], repeated: dict[str, DataFrame], first: dt.date,
                  last: dt.date) -> Callable[[dt.date], dict[str, DataFrame]]:
    """Invoices and lines for a load at ``first`` and one at the first of every month up to ``last``.

    They are told from delivery copies and hashed once, and stored by the first load that sees
    them, so that each load only reads the rows it copies.  Returns the state at the day of a load."""
    made = F.col("created_at")
    stored: dict[str, DataFrame] = {}
    for table, copies in repeated.items():
        rows = without_repeated(raw[table].where(made < ts_lit(last)), table, copies)
        seen_by = F.when(made < ts_lit(first), date_lit(first)).otherwise(F.add_months(F.trunc(made, "month"), 1))
        hashed = rows.select(*stage_columns(table, rows), row_hash(table).alias("_row_hash"), seen_by.alias("_seen_by"))
        path = new_run_dir(rows.sparkSession, f"series-{table}")
        hashed.repartitionByRange("created_at").write.partitionBy("_seen_by").option("compression", "zstd").parquet(path)
        stored[table] = rows.sparkSession.read.schema(hashed.schema).parquet(path)

    def state(day: dt.date) -> dict[str, DataFrame]:
        found = {}
        for table, copies in repeated.items():
            once = once_by_key(copies.where(made < ts_lit(day)), table).withColumn("_row_hash", row_hash(table))
            rows = stored[table].where(F.col("_seen_by") <= date_lit(day)).drop("_seen_by")
            found[table] = rows.unionByName(once.select(*rows.columns))
        return found

    return state


def row_hashes(state: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, _row_hash) for every row of the seven tables."""
    out = None
    for t in ROW_HASH_SPEC:
        part = state[t].select(F.lit(t).alias("table_name"), row_id(t).alias("row_id"),
                               row_hash(t).alias("_row_hash"))
        out = part if out is None else out.unionByName(part)
    return out


def hash_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows new, gone or changed between two hash sets (full outer join on
    (table_name, row_id)); unchanged rows are absent."""
    o = old.select("table_name", "row_id", F.col("_row_hash").alias("old_hash"))
    n = new.select("table_name", "row_id", F.col("_row_hash").alias("new_hash"))
    j = o.join(n, ["table_name", "row_id"], "full")
    status = (F.when(F.col("old_hash").isNull() & F.col("new_hash").isNotNull(), "new")
              .when(F.col("new_hash").isNull() & F.col("old_hash").isNotNull(), "gone")
              .when(~F.col("old_hash").eqNullSafe(F.col("new_hash")), "changed"))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("table_name", "row_id", "status", "old_hash", "new_hash"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _seconds(a: dt.datetime, b: dt.datetime) -> Decimal:
    return Decimal(str((b - a).total_seconds())).quantize(Decimal("0.01"), ROUND_HALF_UP)


def stage_load(wh: Warehouse, state: dict[str, DataFrame], batch_id: int | None = None,
               fail_on: set[str] | None = None,
               copied: Callable[[str, DataFrame], None] | None = None) -> tuple[int, list[tuple]]:
    """Copy the seven tables into stage batch ``batch_id`` (next id if None).

    Returns (batch_id, log rows).  ``fail_on`` names tables whose copy is made
    to fail, to exercise the failure path.  ``copied`` is called with each table's
    name and copy as soon as that is written."""
    if batch_id is None:
        batch_id = wh.next_batch_id()
    log_rows: list[tuple] = []
    loaded_at = _now()
    for i, table in enumerate(STAGE_ORDER, start=1):
        started = _now()

        def log(status: str, rows=None, error=None, finished=None) -> tuple:
            row = (batch_id * 100 + i, batch_id, table, rows, started, finished,
                   _seconds(started, finished) if finished else None, status, error)
            wh.log({n: v.isoformat() if isinstance(v, dt.datetime) else v for n, v in zip(LOG_SCHEMA.names, row)})
            return row

        log("RUNNING", 0)
        try:
            if fail_on and table in fail_on:
                raise StageLoadError(f"copy of {table} failed")
            obs = Observation(f"stage_{table}_{batch_id}")
            df = with_audit(table, state[table], batch_id, loaded_at).observe(
                obs, F.count(F.lit(1)).alias("rows"))
            # Row hashes are hex text, which only an entropy coder makes smaller.
            df.write.mode("overwrite").option("compression", "zstd").parquet(wh.stage_path(batch_id, table))
            rows = int(obs.get["rows"])
        except Exception as exc:  # logged, then re-raised
            log("FAILED", None, str(exc), _now())
            raise StageLoadError(f"stage batch {batch_id}: {table}: {exc}") from exc
        log_rows.append(log("SUCCESS", rows, None, _now()))
        if copied:
            copied(table, wh.spark.read.schema(df.schema).parquet(wh.stage_path(batch_id, table)))
    wh.publish_stage(batch_id)
    return batch_id, log_rows


def read_stage(wh: Warehouse, batch_id: int | None = None) -> dict[str, DataFrame]:
    """The tables of a published stage batch, the newest if none is named."""
    if batch_id is None:
        batch_id = wh.last_stage()
    if batch_id is None or not wh.stage_published(batch_id):
        raise LookupError(f"stage batch {batch_id} under {wh.root} is not published")
    return {t: wh.spark.read.parquet(wh.stage_path(batch_id, t)) for t in STAGE_ORDER}


def stage_log_published(log: DataFrame) -> DataFrame:
    """Log rows with ``published``: whether all copies of their batch succeeded."""
    good = log.groupBy("batch_id").agg((F.count_if(F.col("status") == "SUCCESS") == len(STAGE_ORDER)).alias("published"))
    return log.join(good, "batch_id").select("batch_id", "table_name", "status", "rows_loaded", "published")


def audit_stage_log(log: DataFrame) -> DataFrame:
    """The load log for audit, newest batch first, then log order."""
    return (log.orderBy(F.col("batch_id").desc(), F.col("log_id").asc())
            .select("batch_id", "table_name", "rows_loaded", "started_at", "finished_at",
                    "duration_sec", "status", "error_message"))
