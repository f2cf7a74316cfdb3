"""Audit row hash of stage rows: hex MD5 of a per-table concatenation.

Column texts are concatenated without separators; decimals keep their two
places ('50.00'), dates are yyyy-mm-dd, booleans 'true'/'false'.  Columns
marked optional turn null into ''; any other null makes the hash null, as a
plain text concatenation does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per stage table: the hashed columns in order, and which of them read null as ''.
ROW_HASH_SPEC = {
    "categories": (["category_id", "category_name", "is_active"], {"category_name", "is_active"}),
    "subcategories": (["subcategory_id", "subcategory_name", "category_id"], {"subcategory_name"}),
    "products": (["product_id", "product_name", "unit_price", "cost_price"], {"product_name", "cost_price"}),
    "regions": (["region_id", "country", "county", "city"], set()),
    "customers": (["customer_id", "first_name", "last_name", "region_id", "email"], {"region_id", "email"}),
    "invoices": (["sale_id", "sale_date", "customer_id"], set()),
    "invoice_lines": (["item_id", "sale_id", "product_id", "quantity"], set()),
}


def row_hash(table: str) -> Column:
    cols, optional = ROW_HASH_SPEC[table]
    parts = []
    for c in cols:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")) if c in optional else text)
    return F.md5(F.concat(*parts))


def row_id(table: str) -> Column:
    """The table's first column as decimal text."""
    return F.col(ROW_HASH_SPEC[table][0][0]).cast("string")
