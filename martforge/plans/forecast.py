"""Demand forecast: how much of each product will be sold in each month of a year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How much of the common season a forecast takes over; the rest is an even spread over the months.
SEASON_WEIGHT = 0.5


def _year_ahead(products: DataFrame, sales: DataFrame, year: int) -> DataFrame:
    """(product_id, month, quantity_expected) for ``year``, from the sales of earlier years."""
    past = sales.where(F.col("month") < year * 100)
    first_year = F.floor(F.min("month") / 100)
    per_year = past.groupBy("product_id").agg((F.sum("quantity") / (year - first_year)).alias("per_year"))
    monthly = past.groupBy((F.col("month") % 100).alias("of_year")).agg(F.sum("quantity").alias("n"))
    season = monthly.join(monthly.agg(F.sum("n").alias("total")), F.lit(True)).select("of_year", (F.col("n") / F.col("total")).alias("share"))
    months = products.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("of_year"))
    known = months.join(per_year, "product_id", "left").join(F.broadcast(season), "of_year", "left").fillna(0, ["per_year", "share"])
    share = SEASON_WEIGHT * F.col("share") + (1 - SEASON_WEIGHT) / 12
    return known.select("product_id", (F.col("of_year") + year * 100).alias("month"), (F.col("per_year") * share).alias("quantity_expected"))


def demand_forecast(star: dict[str, DataFrame], years: tuple[int, ...] = (2025, 2026), complete_until: int = 2025) -> DataFrame:
    """Expected quantity per product and month, with the actual one for years up to ``complete_until``.

    A product's average year since its first sale is spread over the months, half evenly and half as all
    products together sell.  That damps the chance ups and downs that repeating last year's months
    would carry on.  Each year learns only from earlier ones.  Products without earlier sales get 0."""
    ids = star["dim_product"].select("product_key", "product_id")
    sales = (star["fact_sales"].groupBy("product_key", F.col("month_year_key").alias("month")).agg(F.sum("quantity").alias("quantity"))
             .join(ids, "product_key").groupBy("product_id", "month").agg(F.sum("quantity").alias("quantity")))
    products = ids.select("product_id").distinct()
    expected = reduce(DataFrame.unionByName, (_year_ahead(products, sales, year) for year in years))
    actual = F.when(F.col("month") <= complete_until * 100 + 12, F.coalesce("quantity", F.lit(0))).alias("quantity_actual")
    return expected.join(sales, ["product_id", "month"], "left").select("product_id", "month", "quantity_expected", actual)
