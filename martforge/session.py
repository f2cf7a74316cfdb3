"""Spark session defaults and the shared storage root used by jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp_ntz arithmetic,
# adaptive execution (runtime join strategy, partition coalescing, skew
# splitting) and a bounded automatic broadcast.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "martforge", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.host", "127.0.0.1")
               .config("spark.driver.bindAddress", "127.0.0.1"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Files that one task keeps open while it writes a table by month; rows of further months are sorted first.
OPEN_FILES = 64


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings that results depend on (time zone) and those that keep memory low."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's checkpoint directory.

    A cluster names it in ``spark.checkpoint.dir``.  When the session has none
    (a local run), one is set below the session's warehouse directory; on a cluster
    that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
        wh = spark.conf.get("spark.sql.warehouse.dir")
        if wh.startswith("file:"):
            wh = wh[len("file:"):]
        conf_dir = os.path.join(wh, "_martforge")
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared root for one run."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
