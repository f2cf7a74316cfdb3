"""Reference SQL (DuckDB) of the star the two loads publish, one row per fact
line with the attributes of the dimension versions it was loaded with, and
reports over it.  Written independently of the Spark jobs to check them:
first load at 2024-01-01 (calendar 2023-01-01..2025-12-31), second load at
2026-01-01 (calendar to 2027-12-31) with one SCD2 run on both dimensions.
Surrogate keys are replaced by (natural id, version)."""


def _products_at(t: str) -> str:
    return f"""(WITH n AS (SELECT s.subcategory_id AS sid, s.subcategory_name, c.category_name
                FROM subcategories s JOIN categories c USING (category_id)),
     f AS (SELECT DISTINCT f.*, n.sid FROM product_updates f JOIN n
           ON f.category_name = n.category_name AND f.subcategory_name = n.subcategory_name
           WHERE f.updated_at < TIMESTAMP '{t}'),
     l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1)
     SELECT COALESCE(l.product_id, p.product_id) AS product_id,
       CASE WHEN l.product_id IS NULL THEN p.subcategory_id ELSE l.sid END AS subcategory_id,
       CASE WHEN l.product_id IS NULL THEN p.product_code ELSE l.product_code END AS product_code,
       CASE WHEN l.product_id IS NULL THEN p.product_name ELSE l.product_name END AS product_name,
       CASE WHEN l.product_id IS NULL THEN p.unit_price ELSE l.unit_price END AS unit_price,
       CASE WHEN l.product_id IS NULL THEN p.cost_price ELSE l.cost_price END AS cost_price,
       CASE WHEN l.product_id IS NULL THEN p.is_active ELSE l.is_active END AS is_active
     FROM products p FULL JOIN l ON p.product_id = l.product_id)"""


def _customers_at(t: str) -> str:
    return f"""(WITH f AS (SELECT DISTINCT * FROM customer_updates WHERE updated_at < TIMESTAMP '{t}'),
     l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
     SELECT COALESCE(l.customer_id, c.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NULL THEN c.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.customer_id IS NULL THEN c.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.customer_id IS NULL THEN c.gender ELSE l.gender END AS gender,
       CASE WHEN l.customer_id IS NULL THEN c.birth_date ELSE l.birth_date END AS birth_date,
       CASE WHEN l.customer_id IS NULL THEN c.region_id ELSE l.region_id END AS region_id,
       CASE WHEN l.customer_id IS NULL THEN c.customer_since ELSE l.customer_since END AS customer_since,
       CASE WHEN l.customer_id IS NULL THEN c.is_active ELSE l.is_active END AS is_active
     FROM customers c FULL JOIN l ON c.customer_id = l.customer_id)"""


def _months(d: str, t: str) -> str:
    a = f"DATE '{t}'"
    return (f"((year({a}) - year({d})) * 12 + (month({a}) - month({d})) "
            f"- CASE WHEN day({a}) < day({d}) THEN 1 ELSE 0 END)")


def _age_group(t: str) -> str:
    y = f"floor({_months('birth_date', t)} / 12)"
    return (f"CASE WHEN birth_date IS NULL THEN 'I Panjohur' WHEN {y} < 25 THEN 'Rinor' "
            f"WHEN {y} < 60 THEN 'I Rritur' ELSE 'Senior' END")


def _tenure(t: str) -> str:
    m = _months("customer_since", t)
    y = f"floor({m} / 12)"
    a = f"DATE '{t}'"
    d = (f"(day({a}) - day(customer_since) + CASE WHEN day({a}) < day(customer_since) "
         f"THEN day(last_day(customer_since)) ELSE 0 END)")
    x = f"CAST(CAST({y} AS BIGINT) * 36525 + ({m} - 12 * {y}) * 3000 + {d} * 100 AS BIGINT)"
    return (f"CAST(sign({x}) * ((abs({x}) * 20 + 36525) // 73050) / 10.0 AS DECIMAL(4,1))")


def _product_src(t: str) -> str:
    return f"""(SELECT p.product_id, c.category_name, s.subcategory_name, p.product_code, p.product_name,
       p.unit_price, p.cost_price,
       CASE WHEN p.unit_price < 50 THEN 'Ekonomik' WHEN p.unit_price < 300 THEN 'Mesatar' ELSE 'Premium' END AS price_band
     FROM {_products_at(t)} p JOIN subcategories s ON s.subcategory_id = p.subcategory_id
     JOIN categories c ON c.category_id = s.category_id WHERE p.is_active)"""


def _customer_src(t: str) -> str:
    return f"""(SELECT c.customer_id, r.country, r.county, r.city, c.first_name || ' ' || c.last_name AS customer_name,
       c.gender, c.birth_date, c.customer_since, {_age_group(t)} AS age_group, {_tenure(t)} AS tenure_years
     FROM {_customers_at(t)} c JOIN regions r ON r.region_id = c.region_id WHERE c.is_active)"""


def _lines(t: str, cal_end: str) -> str:
    return f"""(SELECT l.item_id, l.product_id, i.customer_id, i.sale_date, i.sale_code, i.sale_channel,
       i.payment_method, l.quantity,
       ROUND(l.quantity * l.unit_price * (100 - COALESCE(l.discount_pct, 0)) * 0.01, 2) AS revenue_net,
       ROUND(l.quantity * l.unit_price * (100 - COALESCE(l.discount_pct, 0)) * (100 + l.tax_rate) * 0.0001, 2) AS revenue_gross,
       ROUND(l.quantity * l.unit_price * COALESCE(l.discount_pct, 0) * 0.01, 2) AS discount_amt,
       COALESCE(l.discount_pct, 0) AS discount_pct
     FROM (SELECT DISTINCT * FROM invoice_lines WHERE created_at < TIMESTAMP '{t}') l
     JOIN (SELECT DISTINCT * FROM invoices WHERE created_at < TIMESTAMP '{t}') i USING (sale_id)
     WHERE l.quantity > 0 AND l.unit_price >= 0 AND COALESCE(l.discount_pct, 0) BETWEEN 0 AND 100
       AND l.tax_rate BETWEEN 0 AND 100 AND i.sale_date BETWEEN DATE '2023-01-01' AND DATE '{cal_end}')"""


def mean2(total: str, n: str) -> str:
    """round(total / n, 2), halves away from zero, in exact integer cents."""
    cents = f"CAST(abs({total}) * 100 AS HUGEINT)"
    return f"(sign({total}) * CAST(({cents} * 2 + {n}) // (2 * {n}) AS DECIMAL(38,0)) * 0.01)"


T1, T2 = "2024-01-01", "2026-01-01"

STAR_LINES_SQL = f"""
WITH dp1 AS (SELECT *, 1 AS v FROM {_product_src(T1)}),
dc0 AS (SELECT *, 1 AS v FROM {_customer_src(T1)}),
ps2 AS {_product_src(T2)},
cs2 AS {_customer_src(T2)},
dc1 AS (
  -- versions closed by the second load carry age and tenure as of that load
  SELECT customer_id, country, county, city, customer_name, gender, birth_date, customer_since,
    CASE WHEN chg THEN {_age_group(T2)} ELSE age_group END AS age_group,
    CASE WHEN chg THEN {_tenure(T2)} ELSE tenure_years END AS tenure_years, v
  FROM (SELECT d.*, EXISTS (SELECT 1 FROM cs2 s WHERE s.customer_id = d.customer_id
          AND (s.city <> d.city OR s.county <> d.county OR s.customer_name <> d.customer_name)) AS chg
        FROM dc0 d)),
dp2 AS (
  SELECT d.* FROM dp1 d WHERE NOT EXISTS (
    SELECT 1 FROM ps2 s WHERE s.product_id = d.product_id AND (s.unit_price <> d.unit_price
      OR s.product_name <> d.product_name OR s.cost_price IS DISTINCT FROM d.cost_price))
  UNION ALL
  SELECT s.*, 2 FROM ps2 s JOIN dp1 d ON s.product_id = d.product_id
   WHERE s.unit_price <> d.unit_price OR s.product_name <> d.product_name
      OR s.cost_price IS DISTINCT FROM d.cost_price
  UNION ALL
  SELECT s.*, 1 FROM ps2 s WHERE NOT EXISTS (SELECT 1 FROM dp1 d WHERE d.product_id = s.product_id)),
dc2 AS (
  SELECT d.* FROM dc0 d WHERE NOT EXISTS (
    SELECT 1 FROM cs2 s WHERE s.customer_id = d.customer_id AND (s.city <> d.city
      OR s.county <> d.county OR s.customer_name <> d.customer_name))
  UNION ALL
  SELECT s.*, 2 FROM cs2 s JOIN dc0 d ON s.customer_id = d.customer_id
   WHERE s.city <> d.city OR s.county <> d.county OR s.customer_name <> d.customer_name
  UNION ALL
  SELECT s.*, 1 FROM cs2 s WHERE NOT EXISTS (SELECT 1 FROM dc0 d WHERE d.customer_id = s.customer_id)),
f1 AS (SELECT l.*, p.category_name, p.subcategory_name, p.product_code, p.product_name,
         p.unit_price AS version_price, p.cost_price, p.price_band, p.v AS product_version,
         c.country, c.county, c.city, c.customer_name, c.gender, c.age_group, c.tenure_years,
         c.v AS customer_version
       FROM {_lines(T1, "2025-12-31")} l JOIN dp1 p USING (product_id) JOIN dc1 c USING (customer_id)),
f2 AS (SELECT l.*, p.category_name, p.subcategory_name, p.product_code, p.product_name,
         p.unit_price AS version_price, p.cost_price, p.price_band, p.v AS product_version,
         c.country, c.county, c.city, c.customer_name, c.gender, c.age_group, c.tenure_years,
         c.v AS customer_version
       FROM {_lines(T2, "2027-12-31")} l JOIN dp2 p USING (product_id) JOIN dc2 c USING (customer_id)
       WHERE l.item_id NOT IN (SELECT item_id FROM f1)),
star AS (
  SELECT *, ROUND(quantity * cost_price, 2) AS cost_total,
         ROUND(revenue_net - quantity * cost_price, 2) AS gross_profit,
         year(sale_date) AS year_number, month(sale_date) AS month_number,
         quarter(sale_date) AS quarter_number, year(sale_date) * 100 + month(sale_date) AS month_year_key
  FROM (SELECT * FROM f1 UNION ALL SELECT * FROM f2))
"""

REVENUE_BY_YEAR_CATEGORY_SQL = STAR_LINES_SQL + f"""
SELECT CASE WHEN grouping(year_number) = 1 THEN '— TOTAL —' ELSE CAST(year_number AS VARCHAR) END AS viti,
  CASE WHEN grouping(category_name) = 1 THEN '— Të gjitha —' ELSE category_name END AS kategoria,
  COUNT(*) AS nr_transaksioneve, SUM(quantity) AS sasia_totale,
  CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS te_ardhura_neto_all,
  CAST(SUM(revenue_gross) AS DECIMAL(22,2)) AS te_ardhura_bruto_all,
  CAST(SUM(discount_amt) AS DECIMAL(22,2)) AS zbritjet_totale_all,
  CAST(SUM(gross_profit) AS DECIMAL(22,2)) AS fitimi_bruto_all,
  CAST({mean2("SUM(revenue_net)", "COUNT(*)")} AS DECIMAL(16,2)) AS mesatare_per_transaksion
FROM star GROUP BY ROLLUP (year_number, category_name)
"""

MONTHLY_TREND_SQL = STAR_LINES_SQL + f""",
g AS (SELECT year_number, month_number, COUNT(*) n,
        COUNT(DISTINCT (customer_id, customer_version)) AS k, SUM(quantity) q,
        SUM(revenue_net) net, SUM(revenue_gross) gross, SUM(discount_amt) disc
      FROM star GROUP BY 1, 2)
SELECT CAST(year_number AS VARCHAR) AS year_label, month_number,
  CASE month_number WHEN 1 THEN 'Janar' WHEN 2 THEN 'Shkurt' WHEN 3 THEN 'Mars' WHEN 4 THEN 'Prill'
    WHEN 5 THEN 'Maj' WHEN 6 THEN 'Qershor' WHEN 7 THEN 'Korrik' WHEN 8 THEN 'Gusht'
    WHEN 9 THEN 'Shtator' WHEN 10 THEN 'Tetor' WHEN 11 THEN 'Nëntor' ELSE 'Dhjetor' END AS month_name,
  CASE month_number WHEN 1 THEN 'Jan' WHEN 2 THEN 'Shk' WHEN 3 THEN 'Mar' WHEN 4 THEN 'Pri'
    WHEN 5 THEN 'Maj' WHEN 6 THEN 'Qer' WHEN 7 THEN 'Kor' WHEN 8 THEN 'Gus'
    WHEN 9 THEN 'Sht' WHEN 10 THEN 'Tet' WHEN 11 THEN 'Nën' ELSE 'Dhj' END AS month_short,
  n AS transaksionet, k AS klientet_aktiv, q AS sasia,
  CAST(net AS DECIMAL(22,2)) AS te_ardhura_neto, CAST(gross AS DECIMAL(22,2)) AS te_ardhura_bruto,
  CAST(disc AS DECIMAL(22,2)) AS zbritjet, CAST({mean2("net", "n")} AS DECIMAL(16,2)) AS aov,
  CAST(SUM(net) OVER (PARTITION BY year_number ORDER BY month_number) AS DECIMAL(32,2)) AS kumulativ_neto,
  CAST(ROUND((net - lag(net) OVER w) * 100 / NULLIF(lag(net) OVER w, 0), 2) AS DECIMAL(38,2)) AS ndryshimi_pct_mom
FROM g WINDOW w AS (PARTITION BY year_number ORDER BY month_number)
"""

GEOGRAPHIC_PERFORMANCE_SQL = STAR_LINES_SQL + f""",
g AS (SELECT country, county, city, COUNT(DISTINCT customer_id) AS k, COUNT(*) AS n,
        SUM(quantity) AS q, SUM(revenue_net) AS net, SUM(gross_profit) AS profit
      FROM star GROUP BY 1, 2, 3)
SELECT country, county, city, k AS klientet, n AS blerjet, q AS sasia,
  CAST(net AS DECIMAL(22,2)) AS te_ardhura_neto, CAST(profit AS DECIMAL(22,2)) AS fitimi_bruto,
  CAST({mean2("net", "n")} AS DECIMAL(16,2)) AS aov,
  CAST({mean2("net", "k")} AS DECIMAL(38,2)) AS ltv_klient,
  CAST(ROUND(n / k, 2) AS DECIMAL(38,2)) AS blerje_per_klient,
  CAST(rank() OVER (ORDER BY net DESC) AS INTEGER) AS rank_te_ardhura,
  CAST(ROUND(net * 100 / NULLIF(SUM(net) OVER (), 0), 2) AS DECIMAL(38,2)) AS pct_e_totalit
FROM g
"""

QUARTERLY_YOY_SQL = STAR_LINES_SQL + """,
g AS (SELECT year_number, quarter_number, COUNT(*) n, SUM(quantity) q, SUM(revenue_net) net,
        SUM(gross_profit) profit, COUNT(DISTINCT (customer_id, customer_version)) k
      FROM star GROUP BY 1, 2)
SELECT 'Q' || quarter_number || '-' || year_number AS quarter_label,
  CAST(year_number AS VARCHAR) AS year_label, quarter_number, n AS transaksionet, q AS sasia,
  CAST(net AS DECIMAL(22,2)) AS te_ardhura_neto, CAST(profit AS DECIMAL(22,2)) AS fitimi_bruto,
  k AS klientet_aktiv, CAST(lag(net) OVER w AS DECIMAL(22,2)) AS te_ardhura_vitin_pare,
  CAST(net - lag(net) OVER w AS DECIMAL(23,2)) AS ndryshimi_absolut,
  CAST(ROUND((net - lag(net) OVER w) * 100 / NULLIF(lag(net) OVER w, 0), 2) AS DECIMAL(38,2)) AS yoy_growth_pct
FROM g WINDOW w AS (PARTITION BY quarter_number ORDER BY year_number)
"""

PRODUCT_MONTH_PIVOT_QUARTER_SUMS_SQL = STAR_LINES_SQL + """
SELECT CAST(year_number AS VARCHAR) AS viti, category_name AS kategoria, product_name AS produkti,
  CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS total_vjetor,
  CAST(SUM(CASE WHEN quarter_number = 1 THEN revenue_net ELSE 0 END) AS DECIMAL(22,2)) AS total_q1,
  CAST(SUM(CASE WHEN quarter_number = 2 THEN revenue_net ELSE 0 END) AS DECIMAL(22,2)) AS total_q2,
  CAST(SUM(CASE WHEN quarter_number = 3 THEN revenue_net ELSE 0 END) AS DECIMAL(22,2)) AS total_q3,
  CAST(SUM(CASE WHEN quarter_number = 4 THEN revenue_net ELSE 0 END) AS DECIMAL(22,2)) AS total_q4
FROM star GROUP BY year_number, category_name, product_name
"""

PARETO_CUSTOMERS_SQL = STAR_LINES_SQL + f""",
g AS (SELECT customer_id, customer_name, city, county, age_group, tenure_years,
        COUNT(*) AS n, SUM(quantity) AS q, SUM(revenue_net) AS net, SUM(gross_profit) AS profit,
        COUNT(DISTINCT month_year_key) AS months, MIN(sale_date) AS first_d, MAX(sale_date) AS last_d
      FROM star GROUP BY 1, 2, 3, 4, 5, 6),
r AS (SELECT *, rank() OVER (ORDER BY net DESC) AS rk, SUM(net) OVER () AS total,
        SUM(net) OVER (ORDER BY net DESC, customer_id, customer_name, city, county, age_group, tenure_years
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM g)
SELECT CAST(rk AS INTEGER) AS renditja, customer_id, customer_name, city, county, age_group, tenure_years,
  n AS nr_blerjeve, q AS sasia_totale, CAST(net AS DECIMAL(22,2)) AS te_ardhura,
  CAST(profit AS DECIMAL(22,2)) AS fitimi, CAST({mean2("net", "n")} AS DECIMAL(16,2)) AS aov,
  months AS muaj_aktiv, first_d AS blerja_e_pare, last_d AS blerja_e_fundit,
  CAST(ROUND(net * 100 / NULLIF(total, 0), 2) AS DECIMAL(38,2)) AS pct_e_totalit,
  CAST(ROUND(running * 100 / NULLIF(total, 0), 2) AS DECIMAL(38,2)) AS pct_kumulativ,
  CASE WHEN ROUND(running * 100 / NULLIF(total, 0), 2) <= 80 THEN 'VIP (Pareto 80%)'
       WHEN ROUND(running * 100 / NULLIF(total, 0), 2) <= 95 THEN 'Aktiv' ELSE 'Sporadik' END AS segmenti,
  CASE WHEN n > 1 THEN CAST(ROUND((last_d - first_d) / (n - 1), 0) AS DECIMAL(38,0)) END AS dite_ndermjet_blerjeve
FROM r
"""

SALES_BY_DAY_TYPE_SQL = STAR_LINES_SQL + f""",
h AS (SELECT *, (month_number, day(sale_date)) IN ((1,1),(1,2),(3,14),(3,22),(4,21),(5,1),(10,19),(11,28),(11,29),(12,8),(12,25)) AS hol,
        dayofweek(sale_date) IN (0, 6) AS wknd FROM star)
SELECT CAST(year_number AS VARCHAR) AS year_label,
  CASE WHEN hol THEN 'holiday' WHEN wknd THEN 'weekend' ELSE 'workday' END AS day_type,
  COUNT(DISTINCT sale_date) AS selling_days, COUNT(*) AS lines, SUM(quantity) AS sasia,
  CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS te_ardhura_neto, CAST(SUM(gross_profit) AS DECIMAL(22,2)) AS fitimi_bruto,
  CAST({mean2("SUM(revenue_net)", "COUNT(DISTINCT sale_date)")} AS DECIMAL(22,2)) AS per_day
FROM h GROUP BY 1, 2
"""

CHANNEL_PAYMENT_MONTHLY_SQL = STAR_LINES_SQL + """
SELECT month_year_key, sale_channel, payment_method, COUNT(DISTINCT sale_code) AS invoices,
  COUNT(*) AS lines, SUM(quantity) AS sasia, CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS te_ardhura_neto,
  CAST(SUM(discount_amt) AS DECIMAL(22,2)) AS zbritjet, CAST(SUM(gross_profit) AS DECIMAL(22,2)) AS fitimi_bruto
FROM star GROUP BY 1, 2, 3
"""

PRICE_BAND_SALES_SQL = STAR_LINES_SQL + """
SELECT CAST(year_number AS VARCHAR) AS year_label, price_band, COUNT(DISTINCT product_id) AS products,
  COUNT(*) AS lines, SUM(quantity) AS sasia, CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS te_ardhura_neto,
  CAST(SUM(gross_profit) AS DECIMAL(22,2)) AS fitimi_bruto,
  CAST(ROUND(SUM(gross_profit) * 100 / NULLIF(SUM(revenue_net) FILTER (WHERE gross_profit IS NOT NULL), 0), 2)
       AS DECIMAL(38,2)) AS marzha_e_peshuar
FROM star GROUP BY 1, 2
"""

CUSTOMER_SEGMENT_MIX_SQL = STAR_LINES_SQL + f""",
g AS (SELECT year_number, age_group, gender, COUNT(DISTINCT customer_id) AS k, COUNT(*) AS n,
        SUM(revenue_net) AS net FROM star GROUP BY 1, 2, 3)
SELECT CAST(year_number AS VARCHAR) AS year_label, age_group, gender, k AS customers, n AS lines,
  CAST(net AS DECIMAL(22,2)) AS te_ardhura_neto, CAST({mean2("net", "n")} AS DECIMAL(16,2)) AS aov,
  CAST(ROUND(net * 100 / NULLIF(SUM(net) OVER (PARTITION BY year_number), 0), 2) AS DECIMAL(38,2)) AS pct_e_vitit
FROM g
"""

REVENUE_BY_REGION_MONTH_SQL = STAR_LINES_SQL + """
SELECT country, county, city, month_year_key, COUNT(DISTINCT customer_id) AS klientet, COUNT(*) AS blerjet,
  SUM(quantity) AS sasia, CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS te_ardhura_neto,
  CAST(SUM(gross_profit) AS DECIMAL(22,2)) AS fitimi_bruto
FROM star GROUP BY 1, 2, 3, 4
"""

CATEGORY_REVENUE_SHARE_SQL = STAR_LINES_SQL + """,
g AS (SELECT year_number, category_name, COUNT(*) n, SUM(revenue_net) net, SUM(gross_profit) profit
      FROM star GROUP BY 1, 2)
SELECT CAST(year_number AS VARCHAR) AS year_label, category_name, n AS lines,
  CAST(net AS DECIMAL(22,2)) AS te_ardhura_neto, CAST(profit AS DECIMAL(22,2)) AS fitimi_bruto,
  CAST(ROUND(profit * 100 / NULLIF(net, 0), 2) AS DECIMAL(38,2)) AS marzha_pct,
  CAST(ROUND(net * 100 / NULLIF(SUM(net) OVER y, 0), 2) AS DECIMAL(38,2)) AS pct_e_vitit,
  CAST(ROUND(SUM(net) OVER (PARTITION BY year_number ORDER BY net DESC, category_name
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 / NULLIF(SUM(net) OVER y, 0), 2) AS DECIMAL(38,2)) AS pct_kumulativ
FROM g WINDOW y AS (PARTITION BY year_number)
"""

PRODUCT_MONTH_PIVOT_SQL = STAR_LINES_SQL + """
SELECT CAST(year_number AS VARCHAR) AS viti, category_name AS kategoria, product_name AS produkti,
  COALESCE(SUM(revenue_net) FILTER (month_number = 1), 0)::DECIMAL(22,2) AS jan,
  COALESCE(SUM(revenue_net) FILTER (month_number = 2), 0)::DECIMAL(22,2) AS shk,
  COALESCE(SUM(revenue_net) FILTER (month_number = 3), 0)::DECIMAL(22,2) AS mar,
  COALESCE(SUM(revenue_net) FILTER (month_number = 4), 0)::DECIMAL(22,2) AS pri,
  COALESCE(SUM(revenue_net) FILTER (month_number = 5), 0)::DECIMAL(22,2) AS maj,
  COALESCE(SUM(revenue_net) FILTER (month_number = 6), 0)::DECIMAL(22,2) AS qer,
  COALESCE(SUM(revenue_net) FILTER (month_number = 7), 0)::DECIMAL(22,2) AS kor,
  COALESCE(SUM(revenue_net) FILTER (month_number = 8), 0)::DECIMAL(22,2) AS gus,
  COALESCE(SUM(revenue_net) FILTER (month_number = 9), 0)::DECIMAL(22,2) AS sht,
  COALESCE(SUM(revenue_net) FILTER (month_number = 10), 0)::DECIMAL(22,2) AS tet,
  COALESCE(SUM(revenue_net) FILTER (month_number = 11), 0)::DECIMAL(22,2) AS nen,
  COALESCE(SUM(revenue_net) FILTER (month_number = 12), 0)::DECIMAL(22,2) AS dhj,
  SUM(revenue_net)::DECIMAL(22,2) AS total_vjetor,
  COALESCE(MAX(revenue_net) FILTER (quarter_number = 1), 0)::DECIMAL(22,2) AS total_q1,
  COALESCE(MAX(revenue_net) FILTER (quarter_number = 2), 0)::DECIMAL(22,2) AS total_q2,
  COALESCE(MAX(revenue_net) FILTER (quarter_number = 3), 0)::DECIMAL(22,2) AS total_q3,
  COALESCE(MAX(revenue_net) FILTER (quarter_number = 4), 0)::DECIMAL(22,2) AS total_q4
FROM star GROUP BY year_number, category_name, product_name
"""

TOP_CUSTOMERS_PER_CITY_SQL = STAR_LINES_SQL + """,
names AS (SELECT customer_id, country, county, city, arg_max(customer_name, v) AS customer_name
          FROM (SELECT * FROM dc0 UNION ALL SELECT * FROM dc2) GROUP BY 1, 2, 3, 4),
sums AS (SELECT country, county, city, customer_id, COUNT(*) AS lines, SUM(revenue_net) AS net FROM star GROUP BY 1, 2, 3, 4)
SELECT country, county, city, row_number() OVER (PARTITION BY country, county, city ORDER BY net DESC, customer_id) AS renditja,
  customer_id, customer_name, lines, CAST(net AS DECIMAL(22,2)) AS te_ardhura_neto
FROM sums JOIN names USING (customer_id, country, county, city) QUALIFY renditja <= 3
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = STAR_LINES_SQL + f""",
g AS (SELECT customer_id, COUNT(DISTINCT customer_version) AS versions, COUNT(DISTINCT sale_code) AS invoices, COUNT(*) AS lines,
        SUM(quantity) AS sasia, SUM(revenue_net) AS net, SUM(gross_profit) AS profit, MIN(sale_date) AS d1, MAX(sale_date) AS d2
      FROM star GROUP BY 1)
SELECT customer_id, versions, invoices, lines, sasia, CAST(net AS DECIMAL(22,2)) AS te_ardhura, CAST(profit AS DECIMAL(22,2)) AS fitimi,
  d1 AS first_purchase, d2 AS last_purchase, CAST({mean2("net", "invoices")} AS DECIMAL(22,2)) AS aov
FROM g
"""

CUSTOMER_COHORT_REVENUE_SQL = STAR_LINES_SQL + f"""
SELECT year(c.customer_since) AS cohort_year, year_number AS sale_year, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines,
  CAST(SUM(revenue_net) AS DECIMAL(22,2)) AS te_ardhura_neto
FROM star JOIN {_customers_at(T2)} c USING (customer_id) GROUP BY 1, 2
"""
