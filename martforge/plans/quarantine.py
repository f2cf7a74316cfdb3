"""Invoice lines a load cannot take, each with the first rule it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = ["item_id", "sale_id", "product_id", "line_number", "quantity", "unit_price",
                "discount_pct", "tax_rate", "created_at"]


def quarantine_lines(lines: DataFrame, invoices: DataFrame, products: DataFrame,
                     product_updates: DataFrame) -> DataFrame:
    """Lines (unique by item_id) with their reason: repeated_line (another
    line holds the same (sale_id, line_number); the smallest item_id is kept),
    bad_quantity, bad_price, bad_discount, bad_tax, no_invoice, unknown_product."""
    keep = (lines.groupBy("sale_id", "line_number")
            .agg(F.min("item_id").alias("_kept_item")))
    inv = invoices.select("sale_id").distinct().withColumn("_has_invoice", F.lit(True))
    known = (products.select("product_id").unionByName(product_updates.select("product_id"))
             .distinct().withColumn("_known_product", F.lit(True)))
    j = (lines.join(keep, ["sale_id", "line_number"], "left")
         .join(inv, "sale_id", "left").join(known, "product_id", "left"))
    reason = (F.when(F.col("item_id") != F.col("_kept_item"), "repeated_line")
              .when(F.col("quantity") <= 0, "bad_quantity")
              .when(F.col("unit_price") < 0, "bad_price")
              .when(~F.col("discount_pct").between(0, 100), "bad_discount")
              .when(~F.col("tax_rate").between(0, 100), "bad_tax")
              .when(F.col("_has_invoice").isNull(), "no_invoice")
              .when(F.col("_known_product").isNull(), "unknown_product"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*LINE_COLUMNS, "reason"))


def value_check_reason() -> Column:
    """The first of the fact's value checks that a line fails; null if it fails none."""
    d = F.coalesce(F.col("discount_pct"), F.lit(0))
    return (F.when(~(F.col("quantity") > 0), "bad_quantity")
            .when(~(F.col("unit_price") >= 0), "bad_price")
            .when(~d.between(0, 100), "bad_discount")
            .when(~F.col("tax_rate").between(0, 100), "bad_tax"))


def value_check_failures(lines: DataFrame) -> DataFrame:
    """Lines failing the fact's value checks, with the first failing check."""
    return lines.withColumn("reason", value_check_reason()).filter(F.col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason")


# Reference SQL (DuckDB) over the delivered tables.
QUARANTINE_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
k AS (SELECT sale_id, line_number, MIN(item_id) AS kept FROM l GROUP BY 1, 2),
r AS (SELECT l.*, CASE
        WHEN l.item_id <> k.kept THEN 'repeated_line'
        WHEN l.quantity <= 0 THEN 'bad_quantity'
        WHEN l.unit_price < 0 THEN 'bad_price'
        WHEN NOT (l.discount_pct BETWEEN 0 AND 100) THEN 'bad_discount'
        WHEN NOT (l.tax_rate BETWEEN 0 AND 100) THEN 'bad_tax'
        WHEN NOT EXISTS (SELECT 1 FROM invoices i WHERE i.sale_id = l.sale_id) THEN 'no_invoice'
        WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
         AND NOT EXISTS (SELECT 1 FROM product_updates u WHERE u.product_id = l.product_id) THEN 'unknown_product'
      END AS reason
      FROM l JOIN k USING (sale_id, line_number))
SELECT item_id, sale_id, product_id, line_number, quantity, unit_price, discount_pct, tax_rate,
       created_at, reason FROM r WHERE reason IS NOT NULL
"""
