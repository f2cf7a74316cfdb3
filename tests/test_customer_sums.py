"""Reports that sum the lines of each customer version before anything is counted per customer."""

import datetime as dt
from decimal import Decimal

import pytest
from martforge.plans.reports import pareto_customers


@pytest.fixture
def star(spark):
    """Customer 1 moved between two loads; invoice B has lines from both. Sales lie up to ten years apart."""
    days = [dt.date(2015, 1, 5), dt.date(2015, 1, 9), dt.date(2024, 12, 5)]
    time = [(i, d, d.year * 100 + d.month) for i, d in enumerate(days)]
    customers = [(10, 1, "Ana", "Tirana", "Tirana", "26-35", Decimal("1.0")), (11, 1, "Ana", "Vlora", "Vlora", "26-35", Decimal("1.0")),
                 (12, 2, "Ben", "Tirana", "Tirana", "26-35", Decimal("1.0"))]
    one, none = Decimal("1.00"), None
    lines = [(10, 0, "A", 1, one, one), (10, 1, "B", 1, one, none), (11, 2, "B", 2, one, one), (11, 2, "C", 1, one, none),
             (12, 0, "D", 1, one, none), (12, 1, "E", 1, one, none), (12, 2, "E", 1, one, none)]
    return {
        "dim_time": spark.createDataFrame(time, "time_key int, full_date date, month_year_key int"),
        "dim_customer": spark.createDataFrame(customers, "customer_key long, customer_id long, customer_name string, city string, "
                                                         "county string, age_group string, tenure_years decimal(4,1)"),
        "fact_sales": spark.createDataFrame(lines, "customer_key long, time_key int, sale_code string, quantity int, "
                                                   "revenue_net decimal(12,2), gross_profit decimal(12,2)")}


def test_active_months_need_no_group_of_their_own(star):
    report = pareto_customers(star)
    assert {(r.customer_id, r.city): r.muaj_aktiv for r in report.collect()} == {(1, "Tirana"): 1, (1, "Vlora"): 1, (2, "Tirana"): 2}
