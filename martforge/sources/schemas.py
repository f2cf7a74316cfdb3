"""Declared schemas of the raw retail tables.  Readers never infer types."""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY10 = T.DecimalType(10, 2)
_MONEY12 = T.DecimalType(12, 2)
_PCT = T.DecimalType(5, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS = {
    "categories": _schema(
        ("category_id", T.IntegerType()), ("category_name", T.StringType()),
        ("description", T.StringType()), ("is_active", T.BooleanType()),
        ("created_at", _TS), ("updated_at", _TS)),
    "subcategories": _schema(
        ("subcategory_id", T.IntegerType()), ("category_id", T.IntegerType()),
        ("subcategory_name", T.StringType()), ("description", T.StringType()),
        ("is_active", T.BooleanType()), ("created_at", _TS), ("updated_at", _TS)),
    "products": _schema(
        ("product_id", T.LongType()), ("subcategory_id", T.IntegerType()),
        ("product_code", T.StringType()), ("product_name", T.StringType()),
        ("unit_price", _MONEY10), ("cost_price", _MONEY10),
        ("unit_of_measure", T.StringType()), ("is_active", T.BooleanType()),
        ("created_at", _TS), ("updated_at", _TS)),
    "regions": _schema(
        ("region_id", T.IntegerType()), ("country", T.StringType()),
        ("county", T.StringType()), ("city", T.StringType()),
        ("postal_code", T.StringType()), ("created_at", _TS)),
    "customers": _schema(
        ("customer_id", T.LongType()), ("customer_code", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("phone", T.StringType()),
        ("gender", T.StringType()), ("birth_date", T.DateType()),
        ("region_id", T.IntegerType()), ("customer_since", T.DateType()),
        ("is_active", T.BooleanType()), ("created_at", _TS), ("updated_at", _TS)),
    "invoices": _schema(
        ("sale_id", T.LongType()), ("sale_code", T.StringType()),
        ("customer_id", T.LongType()), ("region_id", T.IntegerType()),
        ("sale_date", T.DateType()), ("sale_channel", T.StringType()),
        ("payment_method", T.StringType()), ("subtotal", _MONEY12),
        ("discount_total", _MONEY12), ("tax_total", _MONEY12),
        ("grand_total", _MONEY12), ("notes", T.StringType()), ("created_at", _TS)),
    "invoice_lines": _schema(
        ("item_id", T.LongType()), ("sale_id", T.LongType()),
        ("product_id", T.LongType()), ("line_number", T.ShortType()),
        ("quantity", T.IntegerType()), ("unit_price", _MONEY10),
        ("discount_pct", _PCT), ("tax_rate", _PCT), ("created_at", _TS)),
    "product_updates": _schema(
        ("product_id", T.LongType()), ("category_name", T.StringType()),
        ("subcategory_name", T.StringType()), ("product_code", T.StringType()),
        ("product_name", T.StringType()), ("unit_price", _MONEY10),
        ("cost_price", _MONEY10), ("unit_of_measure", T.StringType()),
        ("is_active", T.BooleanType()), ("updated_at", _TS)),
    "customer_updates": _schema(
        ("customer_id", T.LongType()), ("customer_code", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("phone", T.StringType()),
        ("gender", T.StringType()), ("birth_date", T.DateType()),
        ("region_id", T.IntegerType()), ("customer_since", T.DateType()),
        ("is_active", T.BooleanType()), ("updated_at", _TS)),
}

# The seven tables of the source model (the two feeds are inputs to it).
SOURCE_MODEL_TABLES = ("categories", "subcategories", "products", "regions",
                       "customers", "invoices", "invoice_lines")
FEED_TABLES = ("product_updates", "customer_updates")
ALL_TABLES = SOURCE_MODEL_TABLES + FEED_TABLES
