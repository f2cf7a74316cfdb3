"""How tasks take in rows, and the tables and files that jobs write on their way.

Everything is written to the shared folder that all executors see.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from martforge.session import new_run_dir


#: Whole texts are long rows, so Python tasks take in few at a time.
BATCH_ROWS = "500"


def small_batches(spark: SparkSession) -> None:
    """Bound the rows that a Python task of this session holds at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


@contextmanager
def few_rows_at_once(spark: SparkSession):
    """The same for the jobs that run inside a ``with`` block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from files
    that outlive any executor, and Spark knows their size."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """Open a file under a name no other attempt of the task uses: (name, stream).

    A repeated task writes another file; only names that reach the job's result
    are ever read, so leftovers of lost executors do no harm.
    """
    store, path = _at(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """Open one of those files for reading at any offset."""
    store, path = _at(folder)
    return store.open_input_file(f"{path}/{name}")
