"""Duplicate customers, price changes, forecasts, and what a reload or an undone load does to the star."""

import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from martforge.plans.customer_duplicates import customer_duplicates
from martforge.plans.forecast import demand_forecast
from martforge.plans.pipeline import etl_incremental, etl_initial, series_report, star
from martforge.plans.price_effect import price_change_effect
from martforge.plans.reload import LOAD_COLUMNS, differing_rows, rebuild_preview
from martforge.plans.stage import read_stage
from martforge.plans.warehouse import Warehouse
from martforge.sources.feeds import customers_upsert
from martforge.sources.tables import read_sources

PERSON = "customer_id long, first_name string, last_name string, email string, phone string, birth_date string"


def plain_groups(rows):
    """The same groups by following every pair of equal values in turn."""
    master = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while master[x] != x:
            x = master[x]
        return x

    def text(value):
        return unicodedata.normalize("NFC", (value or "").strip(" ")).lower() or None

    seen = {}
    for r in rows:
        digits = "".join(c for c in r.phone or "" if c in "0123456789")
        keys = [("email", text(r.email)), ("name", text(r.first_name), text(r.last_name), r.birth_date),
                ("phone", digits[-10:] if len(digits) >= 10 else None, r.birth_date)]
        for key in keys:
            if None not in key:
                a, b = find(r.customer_id), find(seen.setdefault(key, r.customer_id))
                master[max(a, b)] = min(a, b)
    groups = {}
    for r in rows:
        groups.setdefault(find(r.customer_id), []).append(r.customer_id)
    return {(c, m, len(g)) for m, g in groups.items() if len(g) > 1 for c in g}


def test_duplicates_follow_chains_and_ignore_spelling(spark, data_dir):
    # Made up for the test: none of these people, addresses and numbers is real.
    people = [(1, "Zoë", "Ara", None, None, "1990-01-01"), (2, " ZOË", "ara ", "a@x.al", None, "1990-01-01"),
              (3, "Zoe", "Ara", None, None, "1990-01-01"), (4, "Ben", "Dy", "A@X.AL ", "+355 69 123 4567", "1980-02-02"),
              (5, "B.", "Dy", "", "00355-69-1234567", "1980-02-02"), (6, "B.", "Dy", " ", "1234567", "1980-02-02"),
              (7, "C", "E", None, "1234567", None), (8, "C", "E", None, "0355691234567", None), (9, None, "F", None, None, "1970-01-01"),
              (10, None, "F", None, None, "1970-01-01")]
    people += [(i, f"n{i // 2}", "chain", f"{(i + 1) // 2}@chain", None, "2000-01-01") for i in range(100, 160)]
    df = spark.createDataFrame(people, PERSON).withColumn("birth_date", F.col("birth_date").cast("date"))
    got = {tuple(r) for r in customer_duplicates(df).collect()}
    assert got == plain_groups(df.collect())
    assert {(1, 1, 5), (2, 1, 5), (4, 1, 5), (5, 1, 5), (6, 1, 5), (159, 100, 60)} <= got and not {3, 7, 8, 9, 10} & {r[0] for r in got}
    assert customer_duplicates(df.limit(0)).isEmpty()

    raw = read_sources(spark, f"{data_dir}/sf0.01")
    customers = customers_upsert(raw["customers"], raw["customer_updates"], "2026-01-01")
    found = customer_duplicates(customers)
    assert {tuple(r) for r in found.collect()} == plain_groups(customers.collect())
    surplus = found.where("customer_id <> master_id").select("customer_id")
    assert customer_duplicates(customers.join(surplus, "customer_id", "left_anti")).isEmpty()


def test_steady_share_has_effect_one(spark):
    stamp = lambda df, *names: df.withColumns({n: F.col(n).cast("timestamp_ntz") for n in names})
    products = stamp(spark.createDataFrame([(1, 10.0, "2024-01-01"), (2, 5.0, "2024-01-01")], "product_id long, unit_price double, updated_at string"), "updated_at")
    feed = stamp(spark.createDataFrame([(1, 12.0, "2024-06-30 08:00:00"), (2, 6.0, "2024-06-30"), (2, 7.0, "2024-07-30")],
                                       "product_id long, unit_price double, updated_at string"), "updated_at")
    days = [("2024-05-31", 2, 2), ("2024-06-29", 2, 0), ("2024-06-30", 90, 90), ("2024-07-01", 4, 3), ("2024-07-30", 4, 1), ("2024-07-31", 50, 0)]
    invoices = spark.createDataFrame([(i, d) for i, (d, _, _) in enumerate(days)], "sale_id long, sale_date string").withColumn(
        "sale_date", F.col("sale_date").cast("date"))
    lines = spark.createDataFrame([(2 * i + p, i, p + 1, q[p]) for i, (_, *q) in enumerate(days) for p in (0, 1)] * 2,
                                  "item_id long, sale_id long, product_id long, quantity int")
    got = {(r.product_id, r.new_price): r for r in price_change_effect(products, feed, invoices, lines).collect()}
    assert {k: (r.quantity_before, r.quantity_after, r.all_before, r.all_after, r.other_changes) for k, r in got.items()} == {
        (1, 12.0): (4, 8, 6, 12, 0), (2, 6.0): (2, 4, 6, 12, 1), (2, 7.0): (93, 0, 187, 50, 1)}
    assert got[1, 12.0].effect == got[2, 6.0].effect == 1 and got[2, 7.0].effect == 0


@pytest.fixture(scope="module")
def reloaded(spark, data_dir):
    """The star after both loads, after the second was taken back, and after it ran again."""
    raw = read_sources(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    states = {}
    for name, step in [("initial", lambda: etl_initial(spark, raw, wh)), ("loaded", lambda: etl_incremental(spark, raw, wh)),
                       ("undone", wh.undo_load), ("reloaded", lambda: etl_incremental(spark, raw, wh))]:
        step()
        states[name] = star(wh)
    return wh, states


def test_undone_load_leaves_nothing_and_runs_again(reloaded):
    wh, s = reloaded
    for t in s["initial"]:
        assert differing_rows(s["initial"][t], s["undone"][t]) == 0
        assert differing_rows(s["initial"][t], s["loaded"][t]) > 0
        assert differing_rows(s["loaded"][t].drop(*LOAD_COLUMNS), s["reloaded"][t].drop(*LOAD_COLUMNS)) == 0
    for t, key in (("dim_product", "product_key"), ("dim_customer", "customer_key"), ("fact_sales", "sale_item_key")):
        new = s["reloaded"][t].select(key).exceptAll(s["initial"][t].select(key))
        assert new.join(s["loaded"][t], key, "left_semi").isEmpty()
    assert {r.batch_id for r in wh.load_log().select("batch_id").distinct().collect()} == {1, 2, 3}
    assert [r.batch_id for r in series_report(wh).orderBy("batch_id").collect()] == [1, 3]
    first = Warehouse(wh.spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(LookupError):
        first.undo_load()


def test_preview_equals_a_real_first_load(spark, data_dir, reloaded):
    wh, s = reloaded
    fresh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    etl_initial(spark, read_sources(spark, f"{data_dir}/sf0.001"), fresh, "2026-01-01", "2026-01-01")
    now = {r.item_id: r for r in s["reloaded"]["fact_sales"].collect()}
    rebuilt = {r.item_id: r for r in star(fresh)["fact_sales"].collect()}
    assert rebuilt.keys() < now.keys() and all(r.revenue_net == now[i].revenue_net for i, r in rebuilt.items())
    want = {}
    for i, r in now.items():
        m = want.setdefault(r.month_year_key, [0, 0, 0, 0, 0, None, None])
        new = rebuilt.get(i)
        add = lambda old, value: old if value is None else (old or 0) + value
        m[:] = [m[0] + 1, m[1] + (new is None), m[2] + (new is not None and new.cost_total != r.cost_total), m[3] + r.revenue_net,
                m[4] + (new.revenue_net if new else 0), add(m[5], r.gross_profit), add(m[6], new and new.gross_profit)]
    got = rebuild_preview(s["reloaded"]["fact_sales"], read_stage(wh, 3), "2026-01-01", "2023-01-01", "2025-12-31").collect()
    assert {r[0]: list(r[1:]) for r in got} == want


def test_forecast_learns_only_from_earlier_years(spark):
    dim = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "product_key long, product_id long")
    sold = [(1, 202401, 12), (2, 202402, 12), (1, 202301, 24)]
    fact = lambda rows: spark.createDataFrame(rows, "product_key long, month_year_key int, quantity int")
    forecast = lambda rows: {(r.product_id, r.month): r for r in demand_forecast({"dim_product": dim, "fact_sales": fact(rows)}).collect()}
    got, later = forecast(sold), forecast(sold + [(3, 202503, 1000)])
    assert len(got) == len(later) == 48
    # An average year of 24: half of it even (1 a month), half by season (36 of 48 sold in January).
    assert [round(got[7, m].quantity_expected, 6) for m in (202501, 202502, 202503)] == [10, 4, 1]
    assert all(later[k].quantity_expected == r.quantity_expected for k, r in got.items() if k[1] < 202600)
    assert later[8, 202503].quantity_actual == 1000 and later[8, 202504].quantity_actual == 0 and later[8, 202603].quantity_actual is None
    assert got[8, 202501].quantity_expected == 0 and later[8, 202603].quantity_expected > 0
