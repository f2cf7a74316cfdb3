"""Change feeds: name resolution, merging into current state, source as of T.

The catalog feed names category and subcategory by text; it is resolved to
subcategory ids by exact equi-join.  The state of a product (or customer) at a
cutoff T is its latest feed row before T, else its catalog row.  The latest row
is picked with ``max(struct(updated_at, ...))``, an aggregate with map-side
partial aggregation, so a key with very many feed rows never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.sources.tables import once_by_key, once_given_repeated, repeated_rows

PRODUCT_STATE_COLUMNS = ["product_id", "subcategory_id", "product_code", "product_name",
                         "unit_price", "cost_price", "unit_of_measure", "is_active",
                         "updated_at"]
CUSTOMER_STATE_COLUMNS = ["customer_id", "customer_code", "first_name", "last_name",
                          "email", "phone", "gender", "birth_date", "region_id",
                          "customer_since", "is_active", "created_at", "updated_at"]


def ts_lit(value) -> Column:
    """A timestamp_ntz literal from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def resolve_feed_names(product_updates: DataFrame, categories: DataFrame,
                       subcategories: DataFrame) -> DataFrame:
    """Each distinct feed row with the subcategory id its names resolve to.

    Names compare exactly (case, blanks, Unicode form).  The hierarchy is a
    small, fixed lookup, joined as a (category_name, subcategory_name) key.
    """
    names = (subcategories.select("subcategory_id", "category_id", "subcategory_name")
             .join(categories.select("category_id", "category_name"), "category_id")
             .select("category_name", "subcategory_name",
                     F.col("subcategory_id").alias("resolved_subcategory_id")))
    feed = once_by_key(product_updates, "product_updates")
    return (feed.join(names, ["category_name", "subcategory_name"], "left")
            .withColumn("matched", F.col("resolved_subcategory_id").isNotNull()))


def feed_name_resolution(product_updates, categories, subcategories) -> DataFrame:
    r = resolve_feed_names(product_updates, categories, subcategories)
    return r.select("product_id", "updated_at", "category_name", "subcategory_name",
                    F.col("resolved_subcategory_id").alias("subcategory_id"), "matched")


def _latest(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The row with the greatest updated_at per key (ties are copies)."""
    packed = F.struct(*[F.col(c) for c in ["updated_at"] + [c for c in cols if c != "updated_at"]])
    return (df.groupBy(key).agg(F.max(packed).alias("_s"))
            .select(key, *[F.col(f"_s.{c}").alias(c) for c in cols if c != key]))


def product_feed_before(product_updates, categories, subcategories, cutoff) -> tuple[DataFrame, DataFrame]:
    """(matched feed rows before cutoff, unmatched rows to quarantine)."""
    r = resolve_feed_names(product_updates.filter(F.col("updated_at") < ts_lit(cutoff)),
                           categories, subcategories)
    matched = (r.filter("matched")
               .withColumn("subcategory_id", F.col("resolved_subcategory_id"))
               .drop("resolved_subcategory_id", "matched"))
    unmatched = (r.filter(~F.col("matched"))
                 .select("product_id", "updated_at", "category_name", "subcategory_name",
                         "product_code", "product_name",
                         F.lit("unresolved category/subcategory names").alias("reason")))
    return matched, unmatched


def products_upsert(products, product_updates, categories, subcategories, cutoff) -> tuple[DataFrame, DataFrame]:
    """State of every product at cutoff: latest matched feed row, else catalog row.

    Returns (products state, quarantined feed rows).  ``created_at`` is the
    catalog's, else the first matched feed row's time.
    """
    matched, unmatched = product_feed_before(product_updates, categories, subcategories, cutoff)
    latest = _latest(matched, "product_id", PRODUCT_STATE_COLUMNS)
    first_seen = matched.groupBy("product_id").agg(F.min("updated_at").alias("_first_feed"))
    base = products.select(*PRODUCT_STATE_COLUMNS, "created_at")
    merged = (base.join(latest.withColumn("_feed", F.lit(True)).select(
                  *[F.col(c).alias(f"_f_{c}") if c != "product_id" else F.col(c)
                    for c in PRODUCT_STATE_COLUMNS], "_feed"), "product_id", "full")
              .join(first_seen, "product_id", "left"))
    out = merged.select(
        "product_id",
        *[F.when(F.col("_feed"), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c)
          for c in PRODUCT_STATE_COLUMNS if c != "product_id"],
        F.coalesce(F.col("created_at"), F.col("_first_feed")).alias("created_at"))
    return out, unmatched


def customers_upsert(customers, customer_updates, cutoff) -> DataFrame:
    """State of every customer at cutoff: every column of the latest feed row
    (nulls included), else the customers row; values copied unchanged."""
    feed = once_by_key(customer_updates.filter(F.col("updated_at") < ts_lit(cutoff)),
                       "customer_updates")
    feed_cols = [c for c in CUSTOMER_STATE_COLUMNS if c != "created_at"]
    latest = _latest(feed, "customer_id", feed_cols)
    first_seen = feed.groupBy("customer_id").agg(F.min("updated_at").alias("_first_feed"))
    base = customers.select(*CUSTOMER_STATE_COLUMNS)
    merged = (base.join(latest.withColumn("_feed", F.lit(True)).select(
                  *[F.col(c).alias(f"_f_{c}") if c != "customer_id" else F.col(c)
                    for c in feed_cols], "_feed"), "customer_id", "full")
              .join(first_seen, "customer_id", "left"))
    cols = []
    for c in CUSTOMER_STATE_COLUMNS:
        if c == "customer_id":
            cols.append(F.col(c))
        elif c == "created_at":
            cols.append(F.coalesce(F.col("created_at"), F.col("_first_feed")).alias(c))
        else:
            cols.append(F.when(F.col("_feed"), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c))
    return merged.select(*cols)


def products_insert_new(products, product_updates, categories, subcategories, cutoff) -> DataFrame:
    """Insert-if-absent: feed products missing from the catalog, first state,
    skipped when the product code clashes with the catalog or an earlier insert."""
    matched, _ = product_feed_before(product_updates, categories, subcategories, cutoff)
    absent = matched.join(products.select("product_id"), "product_id", "left_anti")
    first = (absent.groupBy("product_id")
             .agg(F.min(F.struct(*[F.col(c) for c in ["updated_at"] + [
                 c for c in PRODUCT_STATE_COLUMNS if c != "updated_at"]])).alias("_s"))
             .select("product_id", *[F.col(f"_s.{c}").alias(c)
                                     for c in PRODUCT_STATE_COLUMNS if c != "product_id"]))
    fresh = first.join(products.select("product_code").distinct(), "product_code", "left_anti")
    # Among new products sharing a code, the earliest (then smallest id) wins:
    # an aggregate per code, not a window, so a code shared by many rows
    # is combined map-side.
    winners = (fresh.groupBy("product_code")
               .agg(F.min(F.struct("updated_at", "product_id")).alias("_w"))
               .select(F.col("_w.product_id").alias("product_id")))
    return fresh.join(winners, "product_id", "left_semi").select(*PRODUCT_STATE_COLUMNS)


def product_price_history(products, product_updates) -> DataFrame:
    """Every change of unit price between consecutive states of a product:
    its catalog row first, then its feed rows in time order."""
    states = (products.select("product_id", "unit_price", "updated_at", F.lit(0).alias("_src"))
              .unionByName(once_by_key(product_updates, "product_updates")
                           .select("product_id", "unit_price", "updated_at", F.lit(1).alias("_src"))))
    from pyspark.sql import Window
    w = Window.partitionBy("product_id").orderBy("_src", "updated_at")
    prev = states.withColumn("old_price", F.lag("unit_price").over(w))
    return (prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("unit_price")))
            .select("product_id", F.col("updated_at").alias("changed_at"), "old_price",
                    F.col("unit_price").alias("new_price"),
                    F.round((F.col("unit_price") - F.col("old_price")) * 100 / F.col("old_price"), 2)
                    .cast("decimal(38,2)").alias("change_pct")))


def repeated_sales(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of invoices and lines that were delivered more than once, with all their copies, for any cutoff."""
    return {t: repeated_rows(raw[t], t) for t in ("invoices", "invoice_lines")}


def source_as_of(raw: dict[str, DataFrame], cutoff,
                 repeated: dict[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """The seven source tables as they stood at ``cutoff``.

    Products and customers get their feed rows before the cutoff merged in;
    invoices and lines keep rows created before it, delivery copies once;
    categories, subcategories and regions are taken as given.  Returns the
    states and the quarantined (unresolvable) catalog feed rows.  With ``repeated``
    (see ``repeated_sales``) invoices and lines are not shuffled to find their copies.
    """
    products, quarantine = products_upsert(raw["products"], raw["product_updates"],
                                           raw["categories"], raw["subcategories"], cutoff)
    customers = customers_upsert(raw["customers"], raw["customer_updates"], cutoff)
    t = ts_lit(cutoff)
    state = {
        "categories": raw["categories"],
        "subcategories": raw["subcategories"],
        "products": products,
        "regions": raw["regions"],
        "customers": customers,
    }
    for name in ("invoices", "invoice_lines"):
        before = raw[name].filter(F.col("created_at") < t)
        state[name] = (once_given_repeated(before, name, repeated[name], repeated[name].filter(F.col("created_at") < t))
                       if repeated else once_by_key(before, name))
    return state, quarantine


# Reference SQL (DuckDB) over the delivered tables.
FEED_NAME_RESOLUTION_SQL = """
WITH f AS (SELECT DISTINCT * FROM product_updates),
n AS (SELECT s.subcategory_id, s.subcategory_name, c.category_name
      FROM subcategories s JOIN categories c USING (category_id))
SELECT f.product_id, f.updated_at, f.category_name, f.subcategory_name, n.subcategory_id,
       n.subcategory_id IS NOT NULL AS matched
FROM f LEFT JOIN n ON f.category_name = n.category_name AND f.subcategory_name = n.subcategory_name
"""

PRODUCTS_UPSERT_SQL = """
WITH n AS (SELECT s.subcategory_id AS sid, s.subcategory_name, c.category_name
           FROM subcategories s JOIN categories c USING (category_id)),
f AS (SELECT DISTINCT f.*, n.sid FROM product_updates f
      JOIN n ON f.category_name = n.category_name AND f.subcategory_name = n.subcategory_name
      WHERE f.updated_at < TIMESTAMP '2026-01-01'),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1)
SELECT COALESCE(l.product_id, p.product_id) AS product_id,
  CASE WHEN l.product_id IS NOT NULL THEN l.sid ELSE p.subcategory_id END AS subcategory_id,
  CASE WHEN l.product_id IS NOT NULL THEN l.product_code ELSE p.product_code END AS product_code,
  CASE WHEN l.product_id IS NOT NULL THEN l.product_name ELSE p.product_name END AS product_name,
  CASE WHEN l.product_id IS NOT NULL THEN l.unit_price ELSE p.unit_price END AS unit_price,
  CASE WHEN l.product_id IS NOT NULL THEN l.cost_price ELSE p.cost_price END AS cost_price,
  CASE WHEN l.product_id IS NOT NULL THEN l.unit_of_measure ELSE p.unit_of_measure END AS unit_of_measure,
  CASE WHEN l.product_id IS NOT NULL THEN l.is_active ELSE p.is_active END AS is_active,
  CASE WHEN l.product_id IS NOT NULL THEN l.updated_at ELSE p.updated_at END AS updated_at
FROM products p FULL JOIN l ON p.product_id = l.product_id
"""

CUSTOMERS_UPSERT_SQL = """
WITH f AS (SELECT DISTINCT * FROM customer_updates WHERE updated_at < TIMESTAMP '2026-01-01'),
first AS (SELECT customer_id, MIN(updated_at) AS first_at FROM f GROUP BY 1),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT COALESCE(l.customer_id, c.customer_id) AS customer_id,
  CASE WHEN l.customer_id IS NOT NULL THEN l.customer_code ELSE c.customer_code END AS customer_code,
  CASE WHEN l.customer_id IS NOT NULL THEN l.first_name ELSE c.first_name END AS first_name,
  CASE WHEN l.customer_id IS NOT NULL THEN l.last_name ELSE c.last_name END AS last_name,
  CASE WHEN l.customer_id IS NOT NULL THEN l.email ELSE c.email END AS email,
  CASE WHEN l.customer_id IS NOT NULL THEN l.phone ELSE c.phone END AS phone,
  CASE WHEN l.customer_id IS NOT NULL THEN l.gender ELSE c.gender END AS gender,
  CASE WHEN l.customer_id IS NOT NULL THEN l.birth_date ELSE c.birth_date END AS birth_date,
  CASE WHEN l.customer_id IS NOT NULL THEN l.region_id ELSE c.region_id END AS region_id,
  CASE WHEN l.customer_id IS NOT NULL THEN l.customer_since ELSE c.customer_since END AS customer_since,
  CASE WHEN l.customer_id IS NOT NULL THEN l.is_active ELSE c.is_active END AS is_active,
  COALESCE(c.created_at, first.first_at) AS created_at,
  CASE WHEN l.customer_id IS NOT NULL THEN l.updated_at ELSE c.updated_at END AS updated_at
FROM customers c FULL JOIN l ON c.customer_id = l.customer_id
LEFT JOIN first ON first.customer_id = COALESCE(l.customer_id, c.customer_id)
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH s AS (SELECT product_id, unit_price, updated_at, 0 AS src FROM products
           UNION ALL
           SELECT DISTINCT product_id, unit_price, updated_at, 1 AS src FROM product_updates),
p AS (SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY src, updated_at) AS old_price FROM s)
SELECT product_id, updated_at AS changed_at, old_price, unit_price AS new_price,
       CAST(ROUND((unit_price - old_price) * 100 / old_price, 2) AS DECIMAL(38,2)) AS change_pct
FROM p WHERE old_price IS NOT NULL AND old_price <> unit_price
"""
