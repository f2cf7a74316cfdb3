"""Calendar dimension: one row per date with year/quarter/month/day attributes.

Dates come from ``sequence(start, end)``, exploded in Spark; names and fixed
holidays are small literal lookups.  ``time_key`` is the date as yyyymmdd, so
keys of later extensions are always larger than earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.feeds import date_lit

# Month names and short names, January to December.
MONTH_NAMES = ["Janar", "Shkurt", "Mars", "Prill", "Maj", "Qershor", "Korrik", "Gusht",
               "Shtator", "Tetor", "Nëntor", "Dhjetor"]
MONTH_SHORT = ["Jan", "Shk", "Mar", "Pri", "Maj", "Qer", "Kor", "Gus", "Sht", "Tet", "Nën", "Dhj"]
# Day names and short names, Sunday to Saturday.
DAY_NAMES = ["E Diel", "E Hënë", "E Martë", "E Mërkurë", "E Enjte", "E Premte", "E Shtunë"]
DAY_SHORT = ["Die", "Hën", "Mar", "Mër", "Enj", "Pre", "Sht"]
# Fixed public holidays as (month, day, name).
HOLIDAYS = [
    (1, 1, "Viti i Ri"),
    (1, 2, "Viti i Ri"),
    (3, 14, "Dita e Verës"),
    (3, 22, "Dita e Nevruzit"),
    (4, 21, "Dita e Punës"),
    (5, 1, "Dita Ndërkombëtare e Punës"),
    (10, 19, "Dita e Nënë Terezës"),
    (11, 28, "Dita e Pavarësisë"),
    (11, 29, "Dita e Çlirimit"),
    (12, 8, "Dita Kombëtare e Rinisë"),
    (12, 25, "Krishtlindjet"),
]

CALENDAR_COLUMNS = ["time_key", "full_date", "total_label", "year_number", "year_label",
                    "quarter_number", "quarter_label", "month_number", "month_name",
                    "month_short", "month_label", "month_year_key", "day_of_month",
                    "day_of_year", "day_of_week", "day_name", "day_name_short",
                    "iso_week_number", "is_weekend", "is_workday", "is_holiday", "holiday_name"]


def _holiday_name(d: Column) -> Column:
    expr = None
    for m, day, name in HOLIDAYS:
        cond = (F.month(d) == m) & (F.dayofmonth(d) == day)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def calendar_rows(spark: SparkSession, start, end) -> DataFrame:
    """All dates start..end (inclusive) with their calendar attributes."""
    dates = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("full_date"))
    return with_calendar_attributes(dates)


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    d = F.col("full_date")
    y, m = F.year(d), F.month(d)
    dow = F.dayofweek(d) - 1                     # 0 = Sunday .. 6 = Saturday
    hol = _holiday_name(d)
    month_names = F.array(*[F.lit(x) for x in MONTH_NAMES])
    month_short = F.array(*[F.lit(x) for x in MONTH_SHORT])
    day_names = F.array(*[F.lit(x) for x in DAY_NAMES])
    day_short = F.array(*[F.lit(x) for x in DAY_SHORT])
    weekend = dow.isin(0, 6)
    return dates.select(
        (y * 10000 + m * 100 + F.dayofmonth(d)).cast("int").alias("time_key"),
        d.alias("full_date"),
        F.lit("Total").alias("total_label"),
        y.cast("smallint").alias("year_number"),
        y.cast("string").alias("year_label"),
        F.quarter(d).cast("smallint").alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), y.cast("string")).alias("quarter_label"),
        m.cast("smallint").alias("month_number"),
        F.element_at(month_names, m).alias("month_name"),
        F.element_at(month_short, m).alias("month_short"),
        F.concat(F.element_at(month_names, m), F.lit(" "), y.cast("string")).alias("month_label"),
        (y * 100 + m).cast("int").alias("month_year_key"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        dow.cast("smallint").alias("day_of_week"),
        F.element_at(day_names, dow + 1).alias("day_name"),
        F.element_at(day_short, dow + 1).alias("day_name_short"),
        F.weekofyear(d).cast("smallint").alias("iso_week_number"),
        weekend.alias("is_weekend"),
        (~weekend & hol.isNull()).alias("is_workday"),
        hol.isNotNull().alias("is_holiday"),
        hol.alias("holiday_name"),
    )


def extend_calendar(spark: SparkSession, dim_time: DataFrame, end) -> DataFrame:
    """Dates after the calendar's last date up to ``end`` (append only; empty
    when already covered).  The last date is one scalar aggregate; an empty
    calendar is an error, as extending presumes a start."""
    import datetime as dt
    last = dim_time.agg(F.max("full_date")).first()[0]
    if last is None:
        raise ValueError("calendar is empty: build it with calendar_rows first")
    end_d = dt.date.fromisoformat(str(end)[:10])
    if last >= end_d:
        return calendar_rows(spark, last, last).limit(0)
    return calendar_rows(spark, last + dt.timedelta(days=1), end_d)
