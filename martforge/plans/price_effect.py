"""What a price change did to a product's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.sources.feeds import PRODUCT_PRICE_HISTORY_SQL, product_price_history
from martforge.sources.tables import once_by_key


def price_change_effect(products: DataFrame, product_updates: DataFrame, invoices: DataFrame, lines: DataFrame,
                        days: int = 30) -> DataFrame:
    """Each price change with the quantity sold in the ``days`` before and after it.

    ``effect`` is the product's growth over that of all products, so season and general growth
    cancel out: 1 means that the product kept its share.  It is null where there is nothing to
    compare with.  The day of the change itself counts on neither side.  Lines are summed per
    product and day first, so a best-seller has no more rows than days."""
    dated = once_by_key(invoices, "invoices").select("sale_id", F.unix_date("sale_date").alias("sold_on"))
    sold = (once_by_key(lines, "invoice_lines").where("quantity > 0").join(dated, "sale_id")
            .groupBy("product_id", "sold_on").agg(F.sum("quantity").alias("quantity")))
    # Every day's total counts for the changes up to ``days`` later and earlier.
    ahead = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("ahead")
    everything = (sold.groupBy("sold_on").agg(F.sum("quantity").alias("quantity")).select("*", ahead)
                  .groupBy((F.col("sold_on") + F.col("ahead")).alias("day"))
                  .agg(F.sum(F.when(F.col("ahead") > 0, F.col("quantity"))).alias("all_before"),
                       F.sum(F.when(F.col("ahead") < 0, F.col("quantity"))).alias("all_after")))

    near = Window.partitionBy("product_id").orderBy("day").rangeBetween(-days, days)
    changes = (product_price_history(products, product_updates)
               .select("product_id", "changed_at", "old_price", "new_price", F.unix_date(F.to_date("changed_at")).alias("day"))
               .withColumn("other_changes", F.count("*").over(near) - 1))
    since = F.col("sold_on") - F.col("day")
    own = (changes.select("product_id", "changed_at", "day").join(sold, "product_id").where(since.between(-days, days))
           .groupBy("product_id", "changed_at")
           .agg(F.sum(F.when(since < 0, F.col("quantity"))).alias("quantity_before"),
                F.sum(F.when(since > 0, F.col("quantity"))).alias("quantity_after")))
    counted = changes.join(own, ["product_id", "changed_at"], "left").join(everything, "day", "left").fillna(
        0, ["quantity_before", "quantity_after", "all_before", "all_after"])
    growth = lambda what: F.try_divide(F.col(f"{what}_after").cast("double"), F.col(f"{what}_before"))
    return counted.select("product_id", "changed_at", "old_price", "new_price", "quantity_before", "quantity_after",
                          "all_before", "all_after", F.try_divide(growth("quantity"), growth("all")).alias("effect"), "other_changes")


PRICE_CHANGE_EFFECT_SQL = f"""
WITH h AS ({PRODUCT_PRICE_HISTORY_SQL}),
c AS (SELECT product_id, changed_at, old_price, new_price, changed_at::DATE AS d FROM h),
s AS (SELECT l.product_id, i.sale_date, l.quantity
      FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN (SELECT DISTINCT sale_id, sale_date FROM invoices) i USING (sale_id)
      WHERE l.quantity > 0),
t AS (SELECT product_id, sale_date, SUM(quantity) AS q FROM s GROUP BY 1, 2),
a AS (SELECT sale_date, SUM(q) AS q FROM t GROUP BY 1),
n AS (SELECT c.*,
  (SELECT COALESCE(SUM(q), 0) FROM t WHERE t.product_id = c.product_id AND sale_date BETWEEN d - 30 AND d - 1) AS quantity_before,
  (SELECT COALESCE(SUM(q), 0) FROM t WHERE t.product_id = c.product_id AND sale_date BETWEEN d + 1 AND d + 30) AS quantity_after,
  (SELECT COALESCE(SUM(q), 0) FROM a WHERE sale_date BETWEEN d - 30 AND d - 1) AS all_before,
  (SELECT COALESCE(SUM(q), 0) FROM a WHERE sale_date BETWEEN d + 1 AND d + 30) AS all_after,
  (SELECT COUNT(*) - 1 FROM c o WHERE o.product_id = c.product_id AND o.d BETWEEN c.d - 30 AND c.d + 30) AS other_changes
  FROM c)
SELECT product_id, changed_at, old_price, new_price, quantity_before, quantity_after, all_before, all_after,
  CASE WHEN quantity_before > 0 AND all_before > 0 AND all_after > 0
       THEN (quantity_after::DOUBLE / quantity_before) / (all_after::DOUBLE / all_before) END AS effect, other_changes
FROM n
"""
