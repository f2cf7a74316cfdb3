"""Scanning the raw tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import new_run_dir
from martforge.sources.schemas import ALL_TABLES, SOURCE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table as delivered (one Parquet dataset per table)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, root: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    """Lazy scans of every raw table; nothing is read until an action runs."""
    return {n: read_table(spark, root, n) for n in names}


def once(df: DataFrame) -> DataFrame:
    """Identical repeated rows kept once (delivery copies)."""
    return df.dropDuplicates()


# Keys under which repeated rows are whole-row copies of each other.
COPY_KEYS = {
    "invoices": ["sale_id"],
    "invoice_lines": ["item_id"],
    "product_updates": ["product_id", "updated_at"],
    "customer_updates": ["customer_id", "updated_at"],
}


def once_by_key(df: DataFrame, name: str) -> DataFrame:
    """Drop delivery copies, hashing only the copy key instead of whole rows."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df


def key_counts(df: DataFrame, name: str) -> DataFrame:
    """Every copy key with the number of its rows.

    Most keys occur once, so they are dealt out before they are counted: a task then keeps
    ``ROWS_PER_TASK`` of them, not all keys of the files it reads."""
    keys = COPY_KEYS[name]
    return df.select(*keys).repartition(tasks_for(df), *keys).groupBy(*keys).count()


def repeated_keys(df: DataFrame, name: str) -> DataFrame:
    """The copy keys that occur more than once, stored so that their real size decides how they are joined."""
    keys, path = COPY_KEYS[name], new_run_dir(df.sparkSession, f"repeated-{name}")
    key_counts(df, name).where("count > 1").select(*keys).write.parquet(path)
    return df.sparkSession.read.schema(df.select(*keys).schema).parquet(path)


def _unknown(name: str) -> Column:
    """Whether a part of the copy key is null: such rows are few, and equal to no key of a plain join."""
    return reduce(Column.__or__, (F.col(k).isNull() for k in COPY_KEYS[name]))


def _with_keys(df: DataFrame, name: str, marks: DataFrame, how: str) -> DataFrame:
    """The rows of ``df`` whose copy key is in ``marks`` (left_semi) or not (left_anti)."""
    keys = COPY_KEYS[name]
    marks = marks.select(*(F.col(k).alias(f"_{k}") for k in keys))
    return df.join(marks, reduce(Column.__and__, (F.col(k) == F.col(f"_{k}") for k in keys)), how)


def _possible_copies(df: DataFrame, name: str, repeated: DataFrame) -> DataFrame:
    return _with_keys(df, name, repeated, "left_semi").unionByName(df.where(_unknown(name)))


def repeated_rows(df: DataFrame, name: str) -> DataFrame:
    """Every row whose copy key occurs more than once or has a null, stored, so that these few rows are searched for only once."""
    path = new_run_dir(df.sparkSession, f"copies-{name}")
    _possible_copies(df, name, repeated_keys(df, name)).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_repeated(df: DataFrame, name: str, repeated: DataFrame) -> DataFrame:
    """The rows whose copy key is whole and not in ``repeated``: those delivered only once."""
    return _with_keys(df.where(~_unknown(name)), name, repeated, "left_anti")


def once_given_repeated(df: DataFrame, name: str, repeated: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """``once_by_key`` for tables with few copies: only rows with a key of ``repeated`` or a null in it are shuffled.

    ``copies`` are those rows of ``df``, if they are stored already; ``df`` is then read once."""
    copies = _possible_copies(df, name, repeated) if copies is None else copies
    return without_repeated(df, name, repeated).unionByName(copies.dropDuplicates(COPY_KEYS[name]))


#: Rows that one task compares and sums; more rows take more tasks, not more memory.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks share the rows of ``tables`` (Parquet keeps their number, so nothing is read)."""
    return 1 + sum(t.count() for t in tables) // ROWS_PER_TASK


def once_dealt_by(df: DataFrame, name: str, key: str, tasks: int) -> DataFrame:
    """``once_by_key`` for rows that are grouped or joined by ``key`` next; copies are alike in it.

    The rows are dealt to ``tasks`` by ``key`` first.  Copies then meet in one task, no task
    keeps all rows of the file it reads, and what follows needs no further shuffle."""
    return df.repartition(tasks, key).dropDuplicates([key, *(k for k in COPY_KEYS[name] if k != key)])
