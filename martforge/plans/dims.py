"""Product and customer dimensions: initial build and SCD2 update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.measures import (age_group, full_name, gross_margin_pct, price_band,
                                          tenure_years)
from martforge.operators.keys import assign_keys
from martforge.operators.scd2 import HISTORY_COLUMNS, Scd2Result, Scd2Spec, scd2_step
from martforge.sources.feeds import date_lit

PRODUCT_DIM_COLUMNS = ["product_key", "product_id", "total_label", "category_id", "category_name",
                       "subcategory_id", "subcategory_name", "product_code", "product_name",
                       "unit_price", "cost_price", "unit_of_measure", "price_band",
                       "gross_margin_pct"] + HISTORY_COLUMNS
CUSTOMER_DIM_COLUMNS = ["customer_key", "customer_id", "total_label", "country", "county", "city",
                        "postal_code", "customer_code", "customer_name", "email", "gender",
                        "birth_date", "customer_since", "age_group", "tenure_years"] + HISTORY_COLUMNS

PRODUCT_SCD2 = Scd2Spec(natural_key="product_id", surrogate_key="product_key",
                        plain_tracked=["unit_price", "product_name"],
                        null_safe_tracked=["cost_price"])


def _refresh_age(df: DataFrame, as_of: Column) -> DataFrame:
    return (df.withColumn("age_group", age_group("birth_date", as_of))
            .withColumn("tenure_years", tenure_years("customer_since", as_of)))


CUSTOMER_SCD2 = Scd2Spec(natural_key="customer_id", surrogate_key="customer_key",
                         plain_tracked=["city", "county", "customer_name"],
                         on_touch=_refresh_age)


def product_source(products: DataFrame, subcategories: DataFrame, categories: DataFrame,
                   keep: tuple = ()) -> DataFrame:
    """Active products with their hierarchy (inner joins on the small, fixed
    hierarchy tables; their own activity is not considered)."""
    sub = subcategories.select("subcategory_id", "category_id", "subcategory_name")
    cat = categories.select("category_id", "category_name")
    p = products.filter(F.col("is_active"))  # null activity drops the row
    return (p.join(sub, "subcategory_id").join(cat, "category_id")
            .select("product_id", F.lit("Total").alias("total_label"), "category_id",
                    "category_name", "subcategory_id", "subcategory_name", "product_code",
                    "product_name", "unit_price", "cost_price", "unit_of_measure",
                    price_band("unit_price").alias("price_band"),
                    gross_margin_pct().cast("decimal(5,2)").alias("gross_margin_pct"), *keep))


def customer_source(customers: DataFrame, regions: DataFrame, as_of, keep: tuple = ()) -> DataFrame:
    """Active customers with a known region, name and age attributes at as_of
    (a date, or a date column for per-row dates)."""
    a = as_of if isinstance(as_of, Column) else date_lit(as_of)
    r = regions.select("region_id", "country", "county", "city", "postal_code")
    c = customers.filter(F.col("is_active"))
    return (c.join(r, "region_id")
            .select("customer_id", F.lit("Total").alias("total_label"), "country", "county",
                    "city", "postal_code", "customer_code",
                    full_name().alias("customer_name"), "email", "gender", "birth_date",
                    "customer_since", age_group("birth_date", a).alias("age_group"),
                    tenure_years("customer_since", a).alias("tenure_years"), *keep))


def _initial(src: DataFrame, key: str, natural: str, as_of, columns) -> DataFrame:
    opened = src.select("*", date_lit(as_of).alias("effective_from"),
                        F.lit(None).cast("date").alias("effective_to"),
                        F.lit(True).alias("is_current"),
                        F.lit(1).cast("smallint").alias("dw_version"))
    return assign_keys(opened, key, [natural, "dw_version"], start=0).select(*columns)


def product_dim_initial(products, subcategories, categories, as_of) -> DataFrame:
    return _initial(product_source(products, subcategories, categories), "product_key",
                    "product_id", as_of, PRODUCT_DIM_COLUMNS)


def customer_dim_initial(customers, regions, as_of) -> DataFrame:
    return _initial(customer_source(customers, regions, as_of), "customer_key", "customer_id",
                    as_of, CUSTOMER_DIM_COLUMNS)


def product_dim_scd2(dim, products, subcategories, categories, as_of,
                     check_conflicts: bool = True, **kw) -> Scd2Result:
    src = product_source(products, subcategories, categories)
    return scd2_step(dim.select(*PRODUCT_DIM_COLUMNS), src, PRODUCT_SCD2, as_of, check_conflicts, **kw)


def customer_dim_scd2(dim, customers, regions, as_of, check_conflicts: bool = True, **kw) -> Scd2Result:
    src = customer_source(customers, regions, as_of)
    return scd2_step(dim.select(*CUSTOMER_DIM_COLUMNS), src, CUSTOMER_SCD2, as_of, check_conflicts, **kw)
