"""Analytic reports over the published star.

Every report aggregates first (partial aggregation map-side, so hot products
or customers are combined before the shuffle) and orders or windows only the
aggregated rows.  Windows over all rows of a report are plain when the row
count is bounded by a fixed table (calendar months, regions, product
versions of a bounded catalog) and run over sorted ranges when it grows with the
data (customers; see ``operators.windows``).

Amounts are sums of 2-place decimals (exact) and averages are a decimal sum
over a count, rounded once to 2 places, halves away from zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.windows import global_rank_and_running_sum

ALL_LABEL = "— Të gjitha —"
TOTAL_LABEL = "— TOTAL —"
# Pareto segments by cumulative revenue share (percent): up to 80, up to 95, the rest.
PARETO_SEGMENTS = [(80, "VIP (Pareto 80%)"), (95, "Aktiv")]
PARETO_REST = "Sporadik"
MONTH_COLUMNS = ["jan", "shk", "mar", "pri", "maj", "qer", "kor", "gus", "sht", "tet", "nen", "dhj"]


def _dec(c: Column, p: int, s: int = 2) -> Column:
    return c.cast(f"decimal({p},{s})")


def mean2(total: Column, n: Column, p: int = 16) -> Column:
    """round(total / n, 2) for a decimal total and a row count."""
    return _dec(F.round(total.cast("decimal(30,12)") / n, 2), p)


def ratio_pct(num: Column, den: Column, p: int = 38) -> Column:
    """round(num * 100 / den, 2); null when den is 0 or null."""
    # Whole-number division of the doubled value, so that nothing is rounded before the last place.
    wide = lambda c: F.abs(c.cast("decimal(30,2)"))
    doubled = F.call_function("div", wide(num) * F.lit(20_000), F.nullif(wide(den), F.lit(0).cast("decimal(30,2)")))
    hundredths = F.floor((doubled + 1) / 2) * F.signum(num.cast("double")) * F.signum(den.cast("double"))
    return _dec(hundredths.cast("decimal(20,0)") / 100, p)


def lines_enriched(star: dict[str, DataFrame], time_cols=(), product_cols=(),
                   customer_cols=()) -> DataFrame:
    """Fact lines with the requested dimension columns (only those are read)."""
    f = star["fact_sales"]
    for dim, key, cols in (("dim_time", "time_key", time_cols),
                           ("dim_product", "product_key", product_cols),
                           ("dim_customer", "customer_key", customer_cols)):
        if cols:
            # a dimension attribute wins over a fact column of the same name
            # (the fact's month_year_key equals the calendar's)
            f = f.drop(*[c for c in cols if c in f.columns and c != key])
            f = f.join(star[dim].select(key, *cols), key)
    return f


def revenue_by_year_category(star) -> DataFrame:
    """Year x category revenue with year subtotals and a grand total."""
    f = lines_enriched(star, ["year_number", "year_label"], ["category_name"])
    leaf = (f.groupBy("year_number", "year_label", "category_name")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
                 F.sum("revenue_net").alias("net"), F.sum("revenue_gross").alias("gross"),
                 F.sum("discount_amt").alias("disc"), F.sum("gross_profit").alias("profit")))
    # the rollup runs over the (small) leaf table, not over the lines
    r = (leaf.rollup("year_label", "category_name")
         .agg(F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("net").alias("net"),
              F.sum("gross").alias("gross"), F.sum("disc").alias("disc"),
              F.sum("profit").alias("profit"),
              F.grouping("year_label").alias("gy"), F.grouping("category_name").alias("gc")))
    return (r.select(
        F.when(F.col("gy") == 1, TOTAL_LABEL).otherwise(F.col("year_label")).alias("viti"),
        F.when(F.col("gc") == 1, ALL_LABEL).otherwise(F.col("category_name")).alias("kategoria"),
        F.col("n").cast("bigint").alias("nr_transaksioneve"),
        F.col("q").cast("bigint").alias("sasia_totale"),
        _dec(F.col("net"), 22).alias("te_ardhura_neto_all"),
        _dec(F.col("gross"), 22).alias("te_ardhura_bruto_all"),
        _dec(F.col("disc"), 22).alias("zbritjet_totale_all"),
        _dec(F.col("profit"), 22).alias("fitimi_bruto_all"),
        mean2(F.col("net"), F.col("n")).alias("mesatare_per_transaksion"),
        "gy", "gc", "year_label", "category_name")
        .orderBy("gy", F.col("year_label").asc_nulls_last(), "gc",
                 F.col("category_name").asc_nulls_last())
        .drop("gy", "gc", "year_label", "category_name"))


def top_products_by_profit(star, k: int = 10) -> DataFrame:
    """The k product versions (code, name, category, subcategory, band, price)
    with the highest gross profit; ties at rank k may replace each other."""
    keys = ["product_code", "product_name", "category_name", "subcategory_name", "price_band",
            "unit_price"]
    f = lines_enriched(star, (), keys)
    g = (f.groupBy(*keys).agg(
        F.sum("quantity").alias("sasia_shitur"), F.sum("revenue_net").alias("net"),
        F.sum("gross_profit").alias("profit"), F.sum("discount_amt").alias("disc"),
        F.sum("discount_pct").alias("dsum"), F.count("discount_pct").alias("dn"),
        F.countDistinct("customer_key").alias("klientet_unik")))
    order = [F.col("profit").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    top = g.orderBy(*order).limit(k)          # distributed top-k
    w = Window.orderBy(F.col("profit").desc_nulls_last())   # over k rows only
    return (top.select(
        F.rank().over(w).cast("int").alias("renditja"),
        *keys[:-1], F.col("unit_price").alias("cmimi_current"),
        F.col("sasia_shitur").cast("bigint").alias("sasia_shitur"),
        _dec(F.col("net"), 22).alias("te_ardhura_neto"),
        _dec(F.col("profit"), 22).alias("fitimi_bruto"),
        ratio_pct(F.col("profit"), F.col("net"), 10).alias("marzhi_bruto_pct"),
        _dec(F.col("disc"), 22).alias("zbritjet"),
        mean2(F.col("dsum"), F.col("dn"), 10).alias("zbritja_mesatare_pct"),
        F.col("klientet_unik").cast("bigint").alias("klientet_unik"))
        .orderBy("renditja", "product_code", "cmimi_current"))


def monthly_trend(star) -> DataFrame:
    """Per (year, month) with lines: volumes, running yearly net and change
    against the previous month with lines in the same year."""
    f = lines_enriched(star, ["year_number", "year_label", "month_number", "month_name",
                              "month_short"])
    g = (f.groupBy("year_number", "year_label", "month_number", "month_name", "month_short")
         .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_key").alias("klientet_aktiv"),
              F.sum("quantity").alias("sasia"), F.sum("revenue_net").alias("net"),
              F.sum("revenue_gross").alias("gross"), F.sum("discount_amt").alias("disc")))
    # rows: one per calendar month with sales (bounded by the calendar)
    w = Window.partitionBy("year_number").orderBy("month_number")
    prev = F.lag("net").over(w)
    return (g.select(
        "year_label", F.col("month_number").cast("smallint").alias("month_number"),
        "month_name", "month_short",
        F.col("n").cast("bigint").alias("transaksionet"),
        F.col("klientet_aktiv").cast("bigint").alias("klientet_aktiv"),
        F.col("sasia").cast("bigint").alias("sasia"),
        _dec(F.col("net"), 22).alias("te_ardhura_neto"),
        _dec(F.col("gross"), 22).alias("te_ardhura_bruto"),
        _dec(F.col("disc"), 22).alias("zbritjet"),
        mean2(F.col("net"), F.col("n")).alias("aov"),
        _dec(F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0)), 32).alias("kumulativ_neto"),
        ratio_pct(F.col("net") - prev, prev).alias("ndryshimi_pct_mom"),
        "year_number")
        .orderBy("year_number", "month_number").drop("year_number"))


def geographic_performance(star) -> DataFrame:
    """Per (country, county, city) of the customer version."""
    # Lines are summed per customer version before the customer dimension is joined.
    f = (star["fact_sales"].groupBy("customer_key")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("sasia"),
              F.sum("revenue_net").alias("net"), F.sum("gross_profit").alias("profit"))
         .join(star["dim_customer"].select("customer_key", "customer_id", "country", "county", "city"), "customer_key"))
    g = (f.groupBy("country", "county", "city")
         .agg(F.countDistinct("customer_id").alias("klientet"), F.sum("n").alias("n"), F.sum("sasia").alias("sasia"),
              _dec(F.sum("net"), 22).alias("net"), _dec(F.sum("profit"), 22).alias("profit")))
    # rows: one per place of the region table (bounded), so whole-table windows are cheap
    w_all = Window.partitionBy()
    return (g.select(
        "country", "county", "city", F.col("klientet").cast("bigint").alias("klientet"),
        F.col("n").cast("bigint").alias("blerjet"), F.col("sasia").cast("bigint").alias("sasia"),
        _dec(F.col("net"), 22).alias("te_ardhura_neto"),
        _dec(F.col("profit"), 22).alias("fitimi_bruto"),
        mean2(F.col("net"), F.col("n")).alias("aov"),
        _dec(F.round(F.col("net").cast("decimal(30,12)") / F.col("klientet"), 2), 38).alias("ltv_klient"),
        _dec(F.round(F.col("n").cast("decimal(30,12)") / F.col("klientet"), 2), 38).alias("blerje_per_klient"),
        F.rank().over(Window.orderBy(F.col("net").desc_nulls_last())).cast("int").alias("rank_te_ardhura"),
        ratio_pct(F.col("net"), F.sum("net").over(w_all)).alias("pct_e_totalit"))
        .orderBy(F.col("te_ardhura_neto").desc_nulls_last(), "country", "county", "city"))


def quarterly_yoy(star) -> DataFrame:
    """Per (year, quarter) with lines, against the same quarter of the latest
    earlier year that has it."""
    f = lines_enriched(star, ["year_number", "year_label", "quarter_number", "quarter_label"])
    g = (f.groupBy("year_number", "year_label", "quarter_number", "quarter_label")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("sasia"),
              F.sum("revenue_net").alias("net"), F.sum("gross_profit").alias("profit"),
              F.countDistinct("customer_key").alias("klientet_aktiv")))
    w = Window.partitionBy("quarter_number").orderBy("year_number")   # bounded: calendar quarters
    prev = F.lag("net").over(w)
    return (g.select(
        "quarter_label", "year_label", F.col("quarter_number").cast("smallint").alias("quarter_number"),
        F.col("n").cast("bigint").alias("transaksionet"), F.col("sasia").cast("bigint").alias("sasia"),
        _dec(F.col("net"), 22).alias("te_ardhura_neto"),
        _dec(F.col("profit"), 22).alias("fitimi_bruto"),
        F.col("klientet_aktiv").cast("bigint").alias("klientet_aktiv"),
        _dec(prev, 22).alias("te_ardhura_vitin_pare"),
        _dec(F.col("net") - prev, 23).alias("ndryshimi_absolut"),
        ratio_pct(F.col("net") - prev, prev).alias("yoy_growth_pct"),
        "year_number")
        .orderBy("year_number", "quarter_number").drop("year_number"))


def _product_month(star, quarter_fn: str) -> DataFrame:
    f = lines_enriched(star, ["year_number", "year_label", "month_number", "quarter_number"],
                       ["category_name", "product_name"])
    zero = F.lit(0).cast("decimal(12,2)")
    months = [F.sum(F.when(F.col("month_number") == i + 1, F.col("revenue_net")).otherwise(zero))
              .alias(name) for i, name in enumerate(MONTH_COLUMNS)]
    if quarter_fn == "max":
        quarters = [F.coalesce(F.max(F.when(F.col("quarter_number") == q, F.col("revenue_net"))), zero)
                    .alias(f"total_q{q}") for q in range(1, 5)]
    else:
        quarters = [F.sum(F.when(F.col("quarter_number") == q, F.col("revenue_net")).otherwise(zero))
                    .alias(f"total_q{q}") for q in range(1, 5)]
    g = (f.groupBy("year_number", "year_label", "category_name", "product_name")
         .agg(*months, F.sum("revenue_net").alias("total_vjetor"), *quarters))
    return g


def product_month_pivot(star) -> DataFrame:
    """Per (year, category, product name): net per month, the year's total, and
    per quarter the largest single line's net."""
    g = _product_month(star, "max")
    return (g.select(F.col("year_label").alias("viti"), F.col("category_name").alias("kategoria"),
                     F.col("product_name").alias("produkti"),
                     *[_dec(F.col(c), 22).alias(c) for c in MONTH_COLUMNS],
                     _dec(F.col("total_vjetor"), 22).alias("total_vjetor"),
                     *[_dec(F.col(f"total_q{q}"), 22).alias(f"total_q{q}") for q in range(1, 5)],
                     "year_number")
            .orderBy("year_number", F.col("total_vjetor").desc(), "kategoria", "produkti")
            .drop("year_number"))


def product_month_pivot_quarter_sums(star) -> DataFrame:
    """The product-month matrix with quarter columns as true quarter sums."""
    g = _product_month(star, "sum")
    return (g.select(F.col("year_label").alias("viti"), F.col("category_name").alias("kategoria"),
                     F.col("product_name").alias("produkti"),
                     _dec(F.col("total_vjetor"), 22).alias("total_vjetor"),
                     *[_dec(F.col(f"total_q{q}"), 22).alias(f"total_q{q}") for q in range(1, 5)],
                     "year_number")
            .orderBy("year_number", F.col("total_vjetor").desc(), "kategoria", "produkti")
            .drop("year_number"))


def pareto_segment(pct: Column) -> Column:
    expr = None
    for bound, label in PARETO_SEGMENTS:
        expr = F.when(pct <= bound, label) if expr is None else expr.when(pct <= bound, label)
    return expr.otherwise(PARETO_REST)


PARETO_GROUP = ["customer_id", "customer_name", "city", "county", "age_group", "tenure_years"]


def month_bits(dim_time: DataFrame) -> list[Column]:
    """Aggregates that hold the different months of a group as bits, 63 months of the calendar in each.

    Unlike a distinct count they are combined before the shuffle, however many months there are."""
    number = F.floor(F.col("month_year_key") / 100) * 12 + F.col("month_year_key") % 100
    first, last = dim_time.agg(F.min(number), F.max(number)).first()
    place = number - F.lit(first or 0)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 63).cast("int"))
    words = range(((last or 0) - (first or 0)) // 63 + 1)
    return [F.coalesce(F.bit_or(F.when(F.floor(place / 63) == w, bit)), F.lit(0).cast("bigint")).alias(f"_months{w}") for w in words]


def pareto_customers(star) -> DataFrame:
    """Customers (per version attributes) ranked by net revenue with share,
    cumulative share and Pareto segment.  Rank and running sum are global
    orders over a table that grows with the customers, so they run over
    sorted ranges instead of in one partition."""
    # Lines are summed per customer version before the customer dimension is joined.
    months = month_bits(star["dim_time"])
    words = [f"_months{w}" for w in range(len(months))]
    f = (lines_enriched(star, ["full_date", "month_year_key"]).groupBy("customer_key")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("sasia"), F.sum("revenue_net").alias("net"),
              F.sum("gross_profit").alias("profit"), F.min("full_date").alias("first"), F.max("full_date").alias("last"), *months)
         .join(star["dim_customer"].select("customer_key", *PARETO_GROUP), "customer_key"))
    g = (f.groupBy(*PARETO_GROUP)
         .agg(F.sum("n").alias("nr_blerjeve"), F.sum("sasia").alias("sasia_totale"),
              _dec(F.sum("net"), 22).alias("te_ardhura"), _dec(F.sum("profit"), 22).alias("fitimi"),
              reduce(Column.__add__, (F.bit_count(F.bit_or(w)) for w in words)).alias("muaj_aktiv"),
              F.min("first").alias("blerja_e_pare"), F.max("last").alias("blerja_e_fundit")))
    j = global_rank_and_running_sum(g, "te_ardhura", descending=True,
                                    tie_break=PARETO_GROUP, rank_col="renditja",
                                    running_sum_col="_running", total_col="_total")
    pct_cum = ratio_pct(F.col("_running"), F.col("_total"))
    return (j.select(
        "renditja", *PARETO_GROUP,
        F.col("nr_blerjeve").cast("bigint").alias("nr_blerjeve"),
        F.col("sasia_totale").cast("bigint").alias("sasia_totale"),
        _dec(F.col("te_ardhura"), 22).alias("te_ardhura"),
        _dec(F.col("fitimi"), 22).alias("fitimi"),
        mean2(F.col("te_ardhura"), F.col("nr_blerjeve")).alias("aov"),
        F.col("muaj_aktiv").cast("bigint").alias("muaj_aktiv"),
        "blerja_e_pare", "blerja_e_fundit",
        ratio_pct(F.col("te_ardhura"), F.col("_total")).alias("pct_e_totalit"),
        pct_cum.alias("pct_kumulativ"),
        pareto_segment(pct_cum).alias("segmenti"),
        F.when(F.col("nr_blerjeve") > 1,
               F.round(F.datediff("blerja_e_fundit", "blerja_e_pare").cast("decimal(20,0)")
                       / (F.col("nr_blerjeve") - 1), 0)).cast("decimal(38,0)").alias("dite_ndermjet_blerjeve"))
        .orderBy("renditja", *PARETO_GROUP))


def pareto_segment_summary(pareto: DataFrame) -> DataFrame:
    """Report rows, distinct customers and revenue per Pareto segment."""
    g = (pareto.groupBy("segmenti")
         .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("customers"),
              F.sum("te_ardhura").alias("te_ardhura")))
    return (g.select("segmenti", F.col("rows").cast("bigint"), F.col("customers").cast("bigint"),
                     _dec(F.col("te_ardhura"), 32).alias("te_ardhura"),
                     ratio_pct(F.col("te_ardhura"), F.sum("te_ardhura").over(Window.partitionBy()))
                     .alias("pct_e_totalit"))
            .orderBy("segmenti"))
