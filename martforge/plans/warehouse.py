"""Snapshot storage of the warehouse below one root folder.

Layout:
  stage/batch=<b>/<table>          stage copies of batch b
  stage/batch=<b>/_published       marker: every copy of the batch succeeded
  stage_log/                       load log, one small file per event of a copy
  run_metrics/                     per batch and step counts
  validation/                      what each load's lines lacked: dates, products, customers
  quarantine/<what>/batch=<b>      rows set aside by a run
  star/<table>/v=<b>               dimension snapshots written by batch b
  star/fact_sales/batch=<b>/month_year_key=<m>   fact rows appended by batch b
  star/fact_items/batch=<b>        which item ids those rows have, as bitmaps
  _manifest/<n>.json               published state: an entry for each table
  _catalog                         database whose tables follow the published state

Readers only follow the newest manifest, so a run that stops before it
publishes leaves the previous state readable and unchanged; a rerun writes
its own folders again (overwrite) and publishes once at the end.
Logs, metrics and manifests are small JSON files written by the driver through
the file system of the root path, so an event is on record when the next
step begins.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("duration_sec", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("step_no", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("new_members", T.LongType()),
    T.StructField("changed_members", T.LongType()),
    T.StructField("generated", T.LongType()),
    T.StructField("seconds", T.DecimalType(10, 2)),
])


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of a path and the path itself (local, HDFS or object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    store, p = _at(spark, path)
    return store.exists(p)


def names_below(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it does not exist."""
    store, p = _at(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(p)) if store.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    store, p = _at(spark, path)
    _, hidden = _at(spark, f"{p.getParent().toString()}/_{p.getName()}.tmp")
    out = store.create(hidden, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not store.rename(hidden, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    store, p = _at(spark, path)
    stream = store.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _batch_of(manifest: dict[str, dict]) -> int:
    return int(manifest["fact_sales"]["batch_id"])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths -------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def stage_path(self, batch_id: int, table: str) -> str:
        return self.path("stage", f"batch={batch_id}", table)

    def dim_path(self, table: str, batch_id: int) -> str:
        return self.path("star", table, f"v={batch_id}")

    def fact_batch_path(self, batch_id: int) -> str:
        return self.path("star", "fact_sales", f"batch={batch_id}")

    def item_index_path(self, batch_id: int) -> str:
        return self.path("star", "fact_items", f"batch={batch_id}")

    # ---- log and metrics ---------------------------------------------
    def _json(self, sub: str, schema: T.StructType) -> DataFrame:
        if not names_below(self.spark, self.path(sub)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self.path(sub))

    def load_log(self) -> DataFrame:
        """The last event of every copy: RUNNING until it ended."""
        events = self._json("stage_log", LOG_SCHEMA)
        last = F.max_by(F.struct(*LOG_SCHEMA.names), F.col("status") != "RUNNING")
        return events.groupBy("log_id").agg(last.alias("e")).select("e.*")

    def log(self, row: dict) -> None:
        """Put an event of a stage copy on record."""
        name = f"{row['batch_id']:09d}-{row['log_id'] % 100:02d}-{row['status']}.json"
        write_text(self.spark, self.path("stage_log", name), json.dumps(row, default=str))

    def run_metrics(self) -> DataFrame:
        return self._json("run_metrics", METRICS_SCHEMA)

    def append_metrics(self, rows: list[tuple]) -> None:
        lines = [json.dumps(dict(zip(METRICS_SCHEMA.names, r)), default=str) for r in rows]
        write_text(self.spark, self.path("run_metrics", f"{rows[0][0]:09d}.json"), "\n".join(lines))

    def next_batch_id(self) -> int:
        """One more than the largest batch in the load log (1 if none)."""
        return max((int(n[:9]) for n in names_below(self.spark, self.path("stage_log")) if n[:1].isdigit()), default=0) + 1

    # ---- stage -------------------------------------------------------
    def publish_stage(self, batch_id: int) -> None:
        write_text(self.spark, self.path("stage", f"batch={batch_id}", "_published"), "")

    def stage_published(self, batch_id: int) -> bool:
        return path_exists(self.spark, self.path("stage", f"batch={batch_id}", "_published"))

    def last_stage(self) -> int | None:
        """The newest published stage batch."""
        batches = [int(n.split("=")[1]) for n in names_below(self.spark, self.path("stage")) if n.startswith("batch=")]
        return next((b for b in sorted(batches, reverse=True) if self.stage_published(b)), None)

    # ---- manifests ---------------------------------------------------
    def _sequence(self) -> list[int]:
        return [int(n.split(".")[0]) for n in names_below(self.spark, self.path("_manifest")) if n[:1].isdigit()]

    def manifest(self, seq: int | None = None) -> dict[str, dict] | None:
        """The newest (or the given) published manifest as {table_name: entry}."""
        published = self._sequence()
        if not published:
            return None
        seq = max(published) if seq is None else seq
        return json.loads(read_text(self.spark, self.path("_manifest", f"{seq:09d}.json")))

    def manifests(self) -> list[dict[str, dict]]:
        """The manifest of every load that is still part of the star, oldest first."""
        loads: list[dict[str, dict]] = []
        for m in map(self.manifest, self._sequence()):
            loads = [earlier for earlier in loads if _batch_of(earlier) < _batch_of(m)] + [m]
        return loads

    def undo_load(self) -> int:
        """Take back the newest load: publish the state before it again, as a whole.

        Files and log rows of the load stay, but nothing reads its rows any more.  Its surrogate
        keys are not given out again.  Returns the batch that is current now."""
        loads = self.manifests()
        if len(loads) < 2:
            raise LookupError(f"no earlier load under {self.root} to return to")
        before, undone = loads[-2:]
        self.publish([{**e, "max_key": max(int(e["max_key"]), int(undone[t]["max_key"]))} for t, e in before.items()])
        return _batch_of(before)

    def publish(self, entries: list[dict]) -> int:
        """Make a set of snapshots visible at once (a new manifest)."""
        seq = max(self._sequence(), default=0) + 1
        manifest = {e["table_name"]: {**e, "seq": seq} for e in entries}
        write_text(self.spark, self.path("_manifest", f"{seq:09d}.json"), json.dumps(manifest))
        if path_exists(self.spark, self.path("_catalog")):
            from martforge.plans.views import move_tables
            move_tables(self)
        return seq

    def read(self, table: str, entry: dict | None = None) -> DataFrame:
        if entry is None:
            m = self.manifest()
            if m is None or table not in m:
                raise LookupError(f"no published snapshot of {table} under {self.root}")
            entry = m[table]
        paths = list(entry["paths"])
        if table == "fact_sales":
            from martforge.plans.fact import FACT_SCHEMA
            schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("batch", T.LongType())])
            return (self.spark.read.schema(schema)
                    .option("basePath", self.path("star", "fact_sales"))
                    .parquet(*paths).drop("batch"))
        return self.spark.read.parquet(*paths)
