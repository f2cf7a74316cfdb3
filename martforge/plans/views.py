"""The reports as SQL views over catalog tables that follow the published star.

``register_report_views`` puts tables for the star and the load log, and eight
views over them, into a database of the session's catalog.  From then on every
load that publishes moves the tables to its snapshots, so whoever queries a
view, in any session of that catalog, sees the newest star without doing
anything.  Only table locations change; no data are copied or computed until a
view is queried.
"""

from __future__ import annotations

from martforge.plans.fact import FACT_SCHEMA, PARTITION_COLUMN
from martforge.plans.reports import (ALL_LABEL, MONTH_COLUMNS, PARETO_GROUP, PARETO_REST, PARETO_SEGMENTS,
                                     TOTAL_LABEL)
from martforge.plans.warehouse import LOG_SCHEMA, Warehouse, names_below, read_text, write_text

DIMENSIONS = ["dim_time", "dim_product", "dim_customer"]
DATABASE = "martforge"


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pct(num: str, den: str, digits: int = 38) -> str:
    """num * 100 / den to two places, rounded once; null if den is 0."""
    n, d = f"cast({num} as decimal(30,2))", f"cast({den} as decimal(30,2))"
    doubled = f"((abs({n}) * 20000) div nullif(abs({d}), 0))"
    return f"cast(cast(floor(({doubled} + 1) / 2) * sign({n}) * sign({d}) as decimal(20,0)) / 100 as decimal({digits},2))"


def _mean(total: str, n: str, digits: int = 16) -> str:
    return f"cast(round(cast({total} as decimal(30,12)) / {n}, 2) as decimal({digits},2))"


def _sums(**columns: str) -> str:
    return ", ".join(f"cast(sum({c}) as decimal(22,2)) {name}" for name, c in columns.items())


#: Ranges of customer revenue that rank and running sum are worked out in, one after the other.
RANGES = 200
_BOUNDS = ", ".join(str(i / RANGES) for i in range(1, RANGES))
_MONTHS = ", ".join(f"cast(sum(if(month_number = {i}, revenue_net, 0)) as decimal(22,2)) {m}" for i, m in enumerate(MONTH_COLUMNS, 1))
_QUARTERS = ", ".join(f"cast(coalesce(max(if(quarter_number = {q}, revenue_net, null)), 0) as decimal(22,2)) total_q{q}" for q in range(1, 5))
_SEGMENT = " ".join(f"when pct_kumulativ <= {bound} then {sql_text(label)}" for bound, label in PARETO_SEGMENTS)
_CUSTOMER = ", ".join(PARETO_GROUP)

#: View name: (report, query over the tables of the database).
REPORT_VIEWS = {
    "v_r01_revenue_by_year_category": ("revenue_by_year_category", f"""
        select if(gy = 1, {sql_text(TOTAL_LABEL)}, year_label) viti, if(gc = 1, {sql_text(ALL_LABEL)}, category_name) kategoria,
               n nr_transaksioneve, q sasia_totale, net te_ardhura_neto_all, gross te_ardhura_bruto_all,
               disc zbritjet_totale_all, profit fitimi_bruto_all, {_mean("net", "n")} mesatare_per_transaksion
        from (select year_label, category_name, grouping(year_label) gy, grouping(category_name) gc, count(*) n, sum(quantity) q,
                     {_sums(net="revenue_net", gross="revenue_gross", disc="discount_amt", profit="gross_profit")}
              from fact_sales join dim_time using (time_key) join dim_product using (product_key)
              group by rollup (year_label, category_name))
        order by gy, year_label nulls last, gc, category_name nulls last"""),
    # Buyers are told apart for the ten versions only, not for the whole catalog.
    "v_r02_top_products": ("top_products_by_profit", f"""
        with sold as (
            select product_key, sum(quantity) q, sum(revenue_net) net, sum(gross_profit) profit, sum(discount_amt) disc,
                   sum(discount_pct) dsum, count(discount_pct) dn from fact_sales group by product_key),
        versions as (
            select product_key, struct(product_code, product_name, category_name, subcategory_name, price_band, unit_price) version
            from dim_product),
        top as (
            select version, sum(q) sasia_shitur, {_sums(net="net", profit="profit", zbritjet="disc")}, sum(dsum) dsum, sum(dn) dn
            from sold join versions using (product_key) group by version
            order by profit desc nulls last, version.product_code nulls last, version.product_name nulls last,
                     version.category_name nulls last, version.subcategory_name nulls last, version.price_band nulls last,
                     version.unit_price nulls last limit 10),
        buyers as (
            select version, count(distinct customer_key) klientet_unik
            from fact_sales join (select product_key, version from versions join top using (version)) using (product_key) group by version)
        select cast(rank() over (order by profit desc nulls last) as int) renditja, version.product_code, version.product_name,
               version.category_name, version.subcategory_name, version.price_band, version.unit_price cmimi_current, sasia_shitur,
               net te_ardhura_neto, profit fitimi_bruto, {_pct("profit", "net", 10)} marzhi_bruto_pct, zbritjet,
               {_mean("dsum", "dn", 10)} zbritja_mesatare_pct, klientet_unik
        from top join buyers using (version)
        order by renditja, product_code, cmimi_current"""),
    "v_r03_monthly_trend": ("monthly_trend", f"""
        select year_label, cast(month_number as smallint) month_number, month_name, month_short, n transaksionet, klientet_aktiv, sasia,
               net te_ardhura_neto, gross te_ardhura_bruto, disc zbritjet, {_mean("net", "n")} aov,
               cast(sum(net) over (partition by year_number order by month_number) as decimal(32,2)) kumulativ_neto,
               {_pct("net - previous", "previous")} ndryshimi_pct_mom
        from (select *, lag(net) over (partition by year_number order by month_number) previous
              from (select year_number, year_label, month_number, month_name, month_short, count(*) n,
                           count(distinct customer_key) klientet_aktiv, sum(quantity) sasia,
                           {_sums(net="revenue_net", gross="revenue_gross", disc="discount_amt")}
                    from fact_sales join dim_time using (time_key)
                    group by year_number, year_label, month_number, month_name, month_short))
        order by year_number, month_number"""),
    "v_r04_geographic_performance": ("geographic_performance", f"""
        select country, county, city, klientet, n blerjet, sasia, net te_ardhura_neto, profit fitimi_bruto, {_mean("net", "n")} aov,
               {_mean("net", "klientet", 38)} ltv_klient, {_mean("n", "klientet", 38)} blerje_per_klient,
               cast(rank() over (order by net desc nulls last) as int) rank_te_ardhura, {_pct("net", "sum(net) over ()")} pct_e_totalit
        from (select country, county, city, count(distinct customer_id) klientet, sum(n) n, sum(sasia) sasia,
                     {_sums(net="net", profit="profit")}
              from (select customer_key, count(*) n, sum(quantity) sasia, sum(revenue_net) net, sum(gross_profit) profit
                    from fact_sales group by customer_key)
              join dim_customer using (customer_key) group by country, county, city)
        order by net desc nulls last, country, county, city"""),
    "v_r05_quarterly_yoy": ("quarterly_yoy", f"""
        select quarter_label, year_label, cast(quarter_number as smallint) quarter_number, n transaksionet, sasia, net te_ardhura_neto,
               profit fitimi_bruto, klientet_aktiv, previous te_ardhura_vitin_pare,
               cast(net - previous as decimal(23,2)) ndryshimi_absolut, {_pct("net - previous", "previous")} yoy_growth_pct
        from (select *, lag(net) over (partition by quarter_number order by year_number) previous
              from (select year_number, year_label, quarter_number, quarter_label, count(*) n, sum(quantity) sasia,
                           {_sums(net="revenue_net", profit="gross_profit")}, count(distinct customer_key) klientet_aktiv
                    from fact_sales join dim_time using (time_key)
                    group by year_number, year_label, quarter_number, quarter_label))
        order by year_number, quarter_number"""),
    "v_r06_product_month_pivot": ("product_month_pivot", f"""
        select viti, kategoria, produkti, {", ".join(MONTH_COLUMNS)}, total_vjetor, total_q1, total_q2, total_q3, total_q4
        from (select year_number, year_label viti, category_name kategoria, product_name produkti, {_MONTHS},
                     {_sums(total_vjetor="revenue_net")}, {_QUARTERS}
              from fact_sales join dim_time using (time_key) join dim_product using (product_key)
              group by year_number, year_label, category_name, product_name)
        order by year_number, total_vjetor desc, kategoria, produkti"""),
    # Months are a list for each customer version, so that names and places are not shuffled with every month.
    # Rank and running sum go range by range, so that no task orders all customers.
    "v_r07_pareto_customers": ("pareto_customers", f"""
        with customers as (
            select {_CUSTOMER}, sum(n) nr_blerjeve, sum(sasia) sasia_totale, {_sums(te_ardhura="net", fitimi="profit")},
                   cast(size(array_distinct(flatten(collect_list(months)))) as bigint) muaj_aktiv,
                   min(first) blerja_e_pare, max(last) blerja_e_fundit
            from (select customer_key, sum(n) n, sum(sasia) sasia, sum(net) net, sum(profit) profit, min(first) first, max(last) last,
                         collect_set(month_year_key) months
                  from (select customer_key, t.month_year_key, count(*) n, sum(quantity) sasia, sum(revenue_net) net,
                               sum(gross_profit) profit, min(full_date) first, max(full_date) last
                        from fact_sales f join dim_time t using (time_key) group by customer_key, t.month_year_key)
                  group by customer_key)
            join dim_customer using (customer_key) group by {_CUSTOMER}),
        bounded as (select *, (select approx_percentile(te_ardhura, array({_BOUNDS})) from customers) bounds from customers),
        ranged as (select *, size(filter(bounds, b -> b > te_ardhura)) range_no from bounded),
        ranges as (
            select range_no, coalesce(sum(n) over (order by range_no rows between unbounded preceding and 1 preceding), 0) rows_before,
                   coalesce(sum(s) over (order by range_no rows between unbounded preceding and 1 preceding), 0) sum_before,
                   sum(s) over () total
            from (select range_no, count(*) n, sum(te_ardhura) s from ranged group by range_no)),
        ranked as (
            select *, cast(rows_before + rank() over (partition by range_no order by te_ardhura desc) as int) renditja,
                   sum_before + sum(te_ardhura) over (partition by range_no order by te_ardhura desc, {_CUSTOMER.replace(",", " nulls last,")} nulls last
                                                      rows between unbounded preceding and current row) running
            from ranged join ranges using (range_no)),
        shares as (
            select *, {_mean("te_ardhura", "nr_blerjeve")} aov, {_pct("te_ardhura", "total")} pct_e_totalit,
                   {_pct("running", "total")} pct_kumulativ from ranked)
        select renditja, {_CUSTOMER}, nr_blerjeve, sasia_totale, te_ardhura, fitimi, aov, muaj_aktiv, blerja_e_pare, blerja_e_fundit,
               pct_e_totalit, pct_kumulativ, case {_SEGMENT} else {sql_text(PARETO_REST)} end segmenti,
               cast(if(nr_blerjeve > 1, round(cast(datediff(blerja_e_fundit, blerja_e_pare) as decimal(20,0)) / (nr_blerjeve - 1), 0), null)
                    as decimal(38,0)) dite_ndermjet_blerjeve
        from shares order by renditja, {_CUSTOMER}"""),
    "v_audit_stage_log": ("audit_stage_log", """
        select e.batch_id, e.table_name, e.rows_loaded, e.started_at, e.finished_at, e.duration_sec, e.status, e.error_message
        from (select max_by(struct(*), status <> 'RUNNING') e from load_log group by log_id)
        order by e.batch_id desc, e.log_id"""),
}


def _columns(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def move_tables(wh: Warehouse) -> None:
    """Point the catalog's tables to the published state."""
    sql, published = wh.spark.sql, wh.manifest()
    database = read_text(wh.spark, wh.path("_catalog"))
    for table in DIMENSIONS:
        sql(f"alter table {database}.{table} set location '{published[table]['paths'][0]}'")
    wanted = {f"{batch.rsplit('/', 1)[1]}/{month}" for batch in published["fact_sales"]["paths"]
              for month in names_below(wh.spark, batch) if month.startswith(PARTITION_COLUMN)}
    present = {r[0] for r in sql(f"show partitions {database}.fact_sales").collect()}
    part = lambda p: "partition (" + p.replace("/", ", ") + ")"
    if gone := present - wanted:
        sql(f"alter table {database}.fact_sales drop {', '.join(map(part, sorted(gone)))}")
    if new := wanted - present:
        root = wh.path("star", "fact_sales")
        sql(f"alter table {database}.fact_sales add " + " ".join(f"{part(p)} location '{root}/{p}'" for p in sorted(new)))
    for table in [*DIMENSIONS, "fact_sales", "load_log"]:
        wh.spark.catalog.refreshTable(f"{database}.{table}")


def register_report_views(wh: Warehouse, database: str = DATABASE) -> list[str]:
    """Create the tables and views of a published warehouse in ``database``; returns the views' names.

    Tables and views of those names that stood there before are replaced; data of a table are never removed."""
    sql, published = wh.spark.sql, wh.manifest()
    if published is None:
        raise LookupError(f"nothing is published under {wh.root}: run the first load")
    sql(f"create database if not exists {database}")
    for table in [*DIMENSIONS, "fact_sales", "load_log"]:
        sql(f"drop table if exists {database}.{table}")
    for table in DIMENSIONS:
        sql(f"create table {database}.{table} using parquet location '{published[table]['paths'][0]}'")
    fields = _columns([f for f in FACT_SCHEMA if f.name != PARTITION_COLUMN])
    sql(f"create table {database}.fact_sales ({fields}, batch bigint, {PARTITION_COLUMN} int) using parquet "
        f"partitioned by (batch, {PARTITION_COLUMN}) location '{wh.path('star', 'fact_sales')}'")
    sql(f"create table {database}.load_log ({_columns(LOG_SCHEMA)}) using json location '{wh.path('stage_log')}'")
    write_text(wh.spark, wh.path("_catalog"), database)
    move_tables(wh)
    before = wh.spark.catalog.currentDatabase()
    wh.spark.catalog.setCurrentDatabase(database)      # a view looks its tables up where it was made
    try:
        for name, (_, query) in REPORT_VIEWS.items():
            sql(f"create or replace view {name} as {query}")
    finally:
        wh.spark.catalog.setCurrentDatabase(before)
    return [f"{database}.{name}" for name in REPORT_VIEWS]
