"""Surrogate keys: dense, deterministic numbers above a starting key.

New rows are numbered start+1, start+2, ... in natural-key order by the
distributed row numbers of ``operators.windows``, so no single task sees all
rows; the numbers are stored, so a lost executor cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.windows import number_rows


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest existing key (0 when none): one scalar aggregate."""
    if df is None:
        return 0
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(df: DataFrame, key: str, order: list[str], start: int = 0) -> DataFrame:
    """Add ``key`` = start + row number by ``order`` (unique order columns)."""
    numbered = number_rows(df, "_at", [F.col(c).asc_nulls_last() for c in order])
    return numbered.select((F.col("_at") + F.lit(start + 1)).cast("bigint").alias(key), *df.columns)
