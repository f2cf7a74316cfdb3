"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
delivered tables registered as views under their own names.  Each statement
lives beside the job it checks; this module only collects them by job name."""
from martforge.plans import price_effect as _pe
from martforge.plans import quarantine as _qr
from martforge.plans import star_sql as _st
from martforge.sources import feeds as _f

ORACLE_SQL: dict[str, str] = {
    "feed_name_resolution": _f.FEED_NAME_RESOLUTION_SQL,
    "products_upsert": _f.PRODUCTS_UPSERT_SQL,
    "customers_upsert": _f.CUSTOMERS_UPSERT_SQL,
    "product_price_history": _f.PRODUCT_PRICE_HISTORY_SQL,
    "price_change_effect": _pe.PRICE_CHANGE_EFFECT_SQL,
    "quarantine_lines": _qr.QUARANTINE_LINES_SQL,
    "revenue_by_year_category": _st.REVENUE_BY_YEAR_CATEGORY_SQL,
    "monthly_trend": _st.MONTHLY_TREND_SQL,
    "geographic_performance": _st.GEOGRAPHIC_PERFORMANCE_SQL,
    "quarterly_yoy": _st.QUARTERLY_YOY_SQL,
    "product_month_pivot_quarter_sums": _st.PRODUCT_MONTH_PIVOT_QUARTER_SUMS_SQL,
    "pareto_customers": _st.PARETO_CUSTOMERS_SQL,
    "sales_by_day_type": _st.SALES_BY_DAY_TYPE_SQL,
    "channel_payment_monthly": _st.CHANNEL_PAYMENT_MONTHLY_SQL,
    "price_band_sales": _st.PRICE_BAND_SALES_SQL,
    "customer_segment_mix": _st.CUSTOMER_SEGMENT_MIX_SQL,
    "revenue_by_region_month": _st.REVENUE_BY_REGION_MONTH_SQL,
    "category_revenue_share": _st.CATEGORY_REVENUE_SHARE_SQL,
    "product_month_pivot": _st.PRODUCT_MONTH_PIVOT_SQL,
    "top_customers_per_city": _st.TOP_CUSTOMERS_PER_CITY_SQL,
    "customer_purchase_summary": _st.CUSTOMER_PURCHASE_SUMMARY_SQL,
    "customer_cohort_revenue": _st.CUSTOMER_COHORT_REVENUE_SQL,
}
