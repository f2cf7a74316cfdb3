"""Repair values that miss a list of allowed ones only by case, blanks or Unicode form."""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.plans.quality import DOMAINS, PRIMARY_KEYS
from martforge.sources.tables import once_by_key


def allowed_value(value: Column, allowed: list[str]) -> Column:
    """The allowed value that ``value`` means, or null.

    Compared without outer spaces, in lower case, and with accents as parts of their letters: those
    of the allowed values are composed, which is all that Unicode's composed form can add to a match."""
    text = F.trim(value)
    for letter in {x for a in allowed for c in a for x in (c.lower(), c.upper())}:
        apart = unicodedata.normalize("NFD", letter)
        if apart != letter:
            text = F.replace(text, F.lit(apart), F.lit(letter))
    text = F.lower(text)
    return reduce(lambda found, a: found.when(text == a.lower(), a), allowed[1:], F.when(text == allowed[0].lower(), allowed[0]))


def repair_domains(raw: dict[str, DataFrame], domains=DOMAINS) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables with every such value replaced, and a report of all values that were not allowed:
    (table_name, row_id, column_name, old_value, new_value, repaired).  What can't be repaired stays."""
    tables, report = {}, []
    for table, column, allowed in domains:
        rows = tables.get(table, once_by_key(raw[table], table))
        value = F.col(column)
        wrong, meant = value.isNotNull() & ~value.isin(*allowed), allowed_value(value, allowed)
        report.append(rows.where(wrong).select(
            F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).cast("bigint").alias("row_id"), F.lit(column).alias("column_name"),
            value.alias("old_value"), meant.alias("new_value"), meant.isNotNull().alias("repaired")))
        tables[table] = rows.withColumn(column, F.when(wrong, F.coalesce(meant, value)).otherwise(value))
    return tables, reduce(DataFrame.unionByName, report)
