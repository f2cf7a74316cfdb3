"""Declared constraints evaluated as violation counts.

Each check is one aggregate over its table (several rules share the pass) or,
for references, one anti-join of the child's pre-aggregated keys against the
parent's keys: a hot child key (one customer with a third of all invoices)
is combined map-side into one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows(df_rows: list[DataFrame]) -> DataFrame:
    out = None
    for d in df_rows:
        out = d if out is None else out.unionByName(d)
    return out


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, violations): rows with a null per column."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    return (agg.unpivot([], columns, "column_name", "violations")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("violations").cast("bigint")))


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_column, repeated_keys, extra_rows) for a primary key."""
    g = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
                 F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra_rows")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col("repeated_keys").cast("bigint"), F.col("extra_rows").cast("bigint"))


def _not_null(cols: list[str]) -> Column:
    nn = F.lit(True)
    for c in cols:
        nn = nn & F.col(c).isNotNull()
    return nn


def key_counts(df: DataFrame, key_sets: list[list[str]]) -> dict[tuple[str, ...], DataFrame]:
    """Rows per distinct non-null value of each key set, {set: (set columns..., n)}.

    All sets come from one grouping-sets aggregate, so a table with a unique
    key and two references is shuffled once, not three times; each returned
    frame is a filter of that one aggregate (Spark reuses its exchange)."""
    cols = list(dict.fromkeys(c for ks in key_sets for c in ks))
    g = (df.groupingSets([[F.col(c) for c in ks] for ks in key_sets], *cols)
         .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")))
    out = {}
    for ks in key_sets:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in ks)
        out[tuple(ks)] = g.filter((F.col("_gid") == gid) & _not_null(ks)).select(*ks, "n")
    return out


def unique_from_counts(counts: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, columns, repeated_values, rows_involved) from rows per key value."""
    return counts.agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_values"),
                      F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows_involved")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
        F.col("repeated_values").cast("bigint"), F.col("rows_involved").cast("bigint"))


def unique_violations(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, columns, repeated_values, rows_involved); rows with a null
    in the key are skipped (nulls may repeat)."""
    g = df.filter(_not_null(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return unique_from_counts(g, table, cols)


def orphans_from_counts(keys: DataFrame, child_table: str, column: str, parent: DataFrame,
                        parent_table: str, parent_key: str) -> DataFrame:
    """(child, parent, orphan_rows, orphan_keys) from child rows per non-null key."""
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    miss = keys.join(parents, column, "left_anti")
    return miss.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
                    F.count(F.lit(1)).alias("orphan_keys")).select(
        F.lit(f"{child_table}.{column}").alias("child"), F.lit(parent_table).alias("parent"),
        F.col("orphan_rows").cast("bigint"), F.col("orphan_keys").cast("bigint"))


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_table: str, parent_key: str) -> DataFrame:
    """(child, parent, orphan_rows, orphan_keys) for one reference; null child
    values are not violations."""
    keys = (child.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))
    return orphans_from_counts(keys, child_table, column, parent, parent_table, parent_key)


def range_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """(table_name, column_name, violations) where the rule's condition is
    false (a null condition passes, as a CHECK does)."""
    agg = df.agg(*[F.count(F.when(~cond, 1)).alias(c) for c, cond in rules.items()])
    return (agg.unpivot([], list(rules), "column_name", "violations")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("violations").cast("bigint")))


def domain_violations(df: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
    """(table_name, column_name, bad_value, rows) per value outside ``allowed``."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
    return (bad.groupBy(F.col(column).alias("bad_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "bad_value", F.col("rows").cast("bigint")))


def length_violations(df: DataFrame, table: str, limits: dict[str, tuple[Column, int]]) -> DataFrame:
    """(table_name, column_name, max_length, violations, longest) with lengths
    in Unicode code points."""
    aggs = []
    for name, (expr, limit) in limits.items():
        aggs += [F.count(F.when(F.length(expr) > limit, 1)).alias(f"{name}__v"),
                 F.max(F.length(expr)).alias(f"{name}__l")]
    a = df.agg(*aggs)
    parts = [a.select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                      F.lit(limit).cast("int").alias("max_length"),
                      F.col(f"{name}__v").cast("bigint").alias("violations"),
                      F.col(f"{name}__l").cast("int").alias("longest"))
             for name, (_, limit) in limits.items()]
    return _rows(parts)


def scd2_history_checks(dim: DataFrame, dimension: str, natural_key: str) -> DataFrame:
    """(dimension, rule, violations): inverted and closed_current count rows;
    not_one_current, version_gap and overlap count natural keys."""
    from pyspark.sql import Window
    rows = dim.agg(
        F.count(F.when(F.col("effective_to").isNotNull()
                       & (F.col("effective_to") < F.col("effective_from")), 1)).alias("inverted"),
        F.count(F.when(F.col("is_current") & F.col("effective_to").isNotNull(), 1)).alias("closed_current"))
    per_key = dim.groupBy(natural_key).agg(
        F.count(F.when(F.col("is_current"), 1)).alias("cur"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("dw_version").alias("nd"),
        F.min("dw_version").alias("vmin"), F.max("dw_version").alias("vmax"))
    keys = per_key.agg(
        F.count(F.when(F.col("cur") != 1, 1)).alias("not_one_current"),
        F.count(F.when((F.col("vmin") != 1) | (F.col("vmax") != F.col("n"))
                       | (F.col("nd") != F.col("n")), 1)).alias("version_gap"))
    # overlap: sorted by start, a key overlaps iff two consecutive rows do
    w = Window.partitionBy(natural_key).orderBy("effective_from", "dw_version")
    nxt = dim.select(natural_key, "effective_to",
                     F.lead("effective_from").over(w).alias("_next_from"))
    ov = (nxt.filter(F.col("_next_from").isNotNull()
                     & (F.col("effective_to").isNull() | (F.col("_next_from") <= F.col("effective_to"))))
          .select(natural_key).distinct().agg(F.count(F.lit(1)).alias("overlap")))
    parts = [rows.unpivot([], ["inverted", "closed_current"], "rule", "violations"),
             keys.unpivot([], ["not_one_current", "version_gap"], "rule", "violations"),
             ov.unpivot([], ["overlap"], "rule", "violations")]
    return _rows([p.select(F.lit(dimension).alias("dimension"), "rule",
                           F.col("violations").cast("bigint")) for p in parts])
