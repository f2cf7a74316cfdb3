"""Hand-worked cases of the money measures and derived attributes."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions.calendar import calendar_rows
from martforge.functions.measures import (age_group, gross_margin_pct, line_measures, price_band,
                                          tenure_years)


def test_line_measures_hand_case(spark):
    df = spark.createDataFrame([(3, Decimal("9.99"), Decimal("15.00"), Decimal("20.00"))],
                               "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), tax_rate decimal(5,2)")
    r = df.select(*[v.alias(k) for k, v in line_measures().items()]).first()
    assert (r.line_subtotal, r.line_discount, r.line_net, r.line_tax, r.line_total) == (
        Decimal("29.97"), Decimal("4.50"), Decimal("25.47"), Decimal("5.09"), Decimal("30.57"))


def test_line_measures_null_discount_and_negative_quantity(spark):
    df = spark.createDataFrame([(-2, Decimal("10.05"), None, Decimal("20.00")),
                                (1, Decimal("0.05"), Decimal("50.00"), Decimal("10.00"))],
                               "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), tax_rate decimal(5,2)")
    rows = df.select(*[v.alias(k) for k, v in line_measures().items()]).collect()
    assert rows[0].line_net == Decimal("-20.10") and rows[0].line_discount == Decimal("0.00")
    assert rows[0].line_total == Decimal("-24.12")
    # 0.05 * 0.5 = 0.025 -> 0.03 (half away from zero); tax 0.0025 -> 0.00
    assert rows[1].line_net == Decimal("0.03") and rows[1].line_tax == Decimal("0.00")


def test_price_band_edges_and_margin(spark):
    df = spark.createDataFrame([(Decimal(p), c) for p, c in
                                [("49.99", None), ("50.00", Decimal("60")), ("299.99", None),
                                 ("300.00", None), ("100.00", Decimal("60.00"))]],
                               "unit_price decimal(10,2), cost_price decimal(10,2)")
    rows = df.select(price_band().alias("b"), gross_margin_pct().alias("m")).collect()
    assert [r.b for r in rows] == ["Ekonomik", "Mesatar", "Mesatar", "Premium", "Mesatar"]
    assert rows[0].m is None and rows[1].m == Decimal("-20.00") and rows[4].m == Decimal("40.00")


def test_calendar_age_and_tenure(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2025, 2, 28)),
                                (dt.date(2000, 2, 28), dt.date(2025, 2, 28)),
                                (None, dt.date(2025, 2, 28)),
                                (dt.date(2020, 1, 1), dt.date(2025, 3, 1))],
                               "d date, a date")
    rows = df.select(age_group("d", F.col("a")).alias("g"), tenure_years("d", F.col("a")).alias("t")).collect()
    assert [r.g for r in rows] == ["Rinor", "I Rritur", "I Panjohur", "Rinor"]
    assert rows[3].t == Decimal("5.2")


def test_calendar_attributes(spark):
    rows = {r.full_date: r for r in calendar_rows(spark, "2023-01-01", "2024-12-31").collect()}
    assert len(rows) == 731
    d = rows[dt.date(2023, 1, 1)]
    assert (d.day_of_week, d.iso_week_number, d.quarter_label, d.month_year_key, d.is_weekend,
            d.is_holiday, d.holiday_name, d.is_workday, d.day_name) == (
        0, 52, "Q1-2023", 202301, True, True, "Viti i Ri", False, "E Diel")
    e = rows[dt.date(2024, 12, 31)]
    assert e.day_of_year == 366 and e.iso_week_number == 1 and e.time_key == 20241231
