"""The warehouse's declared constraints, checked on the published tables.

All rules about single rows of a table (required columns, ranges, allowed
values) are conditions of one aggregate over it, and all its keys and references
come from one grouping-sets aggregate, so that a table is read twice however
many rules it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.quality import key_counts, orphans_from_counts, unique_from_counts


@dataclass(frozen=True)
class TableRules:
    """What one table declares. A null breaks only ``required``."""
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()            # (column, parent table), by the parent's primary key
    ranges: tuple[tuple[str, str], ...] = ()                # (column, SQL condition)
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()   # (column, allowed values)
    nullable: tuple[str, ...] | None = None                 # columns that may be null; None: no column is required
    unruled: tuple[str, ...] = ()                           # columns that exist for storage only

    def required(self, df: DataFrame) -> list[str]:
        return [] if self.nullable is None else [c for c in df.columns if c not in self.nullable + self.unruled]


_HISTORY = (("effective_to", "effective_to >= effective_from"),)
WAREHOUSE_RULES = {
    "dim_time": TableRules(
        "time_key", ("full_date",), nullable=("holiday_name",),
        ranges=(("quarter_number", "quarter_number between 1 and 4"), ("month_number", "month_number between 1 and 12"),
                ("day_of_month", "day_of_month between 1 and 31"), ("day_of_year", "day_of_year between 1 and 366"),
                ("day_of_week", "day_of_week between 0 and 6"))),
    "dim_product": TableRules(
        "product_key", ranges=_HISTORY,
        nullable=("cost_price", "unit_of_measure", "price_band", "gross_margin_pct", "effective_to")),
    "dim_customer": TableRules(
        "customer_key", ranges=_HISTORY,
        nullable=("postal_code", "customer_code", "email", "gender", "birth_date", "customer_since", "age_group",
                  "tenure_years", "effective_to")),
    "fact_sales": TableRules(
        "sale_item_key", references=(("time_key", "dim_time"), ("product_key", "dim_product"), ("customer_key", "dim_customer")),
        ranges=(("quantity", "quantity > 0"), ("unit_price", "unit_price >= 0")),
        nullable=("sale_code", "line_number", "sale_channel", "payment_method", "cost_total", "gross_profit", "batch_id"),
        unruled=("month_year_key",)),
    "load_log": TableRules(domains=(("status", ("RUNNING", "SUCCESS", "FAILED")),)),
}


def _row_rules(df: DataFrame, table: str, rules: TableRules) -> DataFrame:
    """(constraint_kind, rule, rows_checked, violations) of all rules about single rows, from one aggregate."""
    broken: dict[tuple[str, str], Column] = {("not_null", c): F.col(c).isNull() for c in rules.required(df)}
    broken |= {("check_range", c): ~F.expr(condition) for c, condition in rules.ranges}
    broken |= {("check_domain", c): ~F.col(c).isin(*allowed) for c, allowed in rules.domains}
    counts = F.array(*(F.struct(F.lit(kind).alias("constraint_kind"), F.lit(c).alias("rule"), F.count_if(bad).alias("violations"))
                       for (kind, c), bad in broken.items()))
    return (df.agg(F.count("*").alias("rows_checked"), counts.alias("found"))
            .select(F.lit(table).alias("table_name"), "rows_checked", F.inline("found")))


def _key_rules(tables: dict[str, DataFrame], table: str, rules: TableRules, all_rules: dict[str, TableRules]) -> list[DataFrame]:
    """(constraint_kind, table_name, rule, violations) of keys and references."""
    keys = [k for k in (rules.primary_key, *rules.unique) if k]
    columns = keys + [c for c, _ in rules.references]
    counts = key_counts(tables[table], [[c] for c in columns]) if columns else {}
    found = []
    for key in keys:
        kind = "primary_key" if key == rules.primary_key else "unique"
        found.append(unique_from_counts(counts[key,], table, [key])
                     .select(F.lit(kind).alias("constraint_kind"), "table_name", F.lit(key).alias("rule"), F.col("repeated_values").alias("violations")))
    for column, parent in rules.references:
        found.append(orphans_from_counts(counts[column,], table, column, tables[parent], parent, all_rules[parent].primary_key)
                     .select(F.lit("foreign_key").alias("constraint_kind"), F.lit(table).alias("table_name"), F.lit(column).alias("rule"),
                             F.col("orphan_rows").alias("violations")))
    return found


def constraint_violations(tables: dict[str, DataFrame], rules: dict[str, TableRules] = WAREHOUSE_RULES) -> DataFrame:
    """One row per declared rule with the rows of its table and how many break it; for keys, how many values repeat."""
    by_row = reduce(DataFrame.unionByName, (_row_rules(tables[t], t, r) for t, r in rules.items()))
    by_key = reduce(DataFrame.unionByName, (x for t, r in rules.items() for x in _key_rules(tables, t, r, rules)))
    sizes = by_row.groupBy("table_name").agg(F.max("rows_checked").alias("rows_checked"))
    columns = ["constraint_kind", "table_name", "rule", "rows_checked", F.col("violations").cast("bigint")]
    return by_row.select(*columns).unionByName(by_key.join(sizes, "table_name").select(*columns))
