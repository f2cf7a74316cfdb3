"""Customer records that probably belong to one person."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge.operators.components import connected_components

PHONE_DIGITS = 10


@F.pandas_udf(StringType())
def _plain(text: pd.Series) -> pd.Series:
    """Composed and in lower case; Spark has no function for Unicode forms."""
    return text.str.normalize("NFC").str.lower().str.normalize("NFC")


def _comparable(column: str) -> Column:
    return F.nullif(_plain(F.trim(column)), F.lit(""))


def _phone(column: str) -> Column:
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """Groups of customers that share an e-mail address, name and birth date, or phone and birth date.

    Links pass on: a group is everyone connected, however long the chain.  One row per customer of a
    group of two or more: its master, the group's smallest customer_id, and the group's size.  Values
    that are null, blank or, for phones, shorter than ten digits link nobody.  All who share a value are
    linked to the smallest of them, so a shared address of many customers makes one link for each."""
    known = customers.select("customer_id", "birth_date", _comparable("email").alias("email"), _comparable("first_name").alias("first"),
                             _comparable("last_name").alias("last"), _phone("phone").alias("phone"))
    links = []
    for shared in (["email"], ["first", "last", "birth_date"], ["phone", "birth_date"]):
        holders = known.select("customer_id", *shared).dropna()
        first = holders.groupBy(*shared).agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
        links.append(holders.join(first, shared).select(F.col("customer_id").alias("a"), "b"))
    groups = connected_components(reduce(DataFrame.unionByName, links))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("master_id"), "group_size")
