"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from martforge.sources.schemas import ALL_TABLES


def norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize() if v == v.to_integral() else v, "f") if v is not None else None
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    return v


def norm_dec(v):
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        return format(Decimal(str(v)).quantize(Decimal("0.01")), "f")
    return norm(v)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_rows, duck_rows, columns):
    a = Counter(tuple(norm_dec(r[c]) for c in columns) for r in spark_rows)
    b = Counter(tuple(norm_dec(v) for v in r) for r in duck_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert not only_a and not only_b, f"spark only: {only_a}\nduckdb only: {only_b}"
