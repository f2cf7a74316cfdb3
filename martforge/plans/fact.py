"""Invoice-line sales fact: value checks, star lookups, measures.

A stage line loads when its values pass the checks, its invoice exists, the
sale date is in the calendar and its product and the invoice's customer have
a current dimension version; any miss drops the line (it is accounted for by
``fact_coverage`` and set aside by ``quarantine``).  The lookups are plain
equi-joins: the calendar and the product dimension are bounded (dates;
catalog).  The customer dimension grows with the data and is joined to the
invoices first, so lines are shuffled once, by sale_id, and never by customer,
where the walk-in account is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.measures import cost_and_profit, line_measures
from martforge.session import new_run_dir

FACT_COLUMNS = ["sale_item_key", "item_id", "time_key", "product_key", "customer_key",
                "sale_code", "line_number", "sale_channel", "payment_method", "quantity",
                "unit_price", "discount_pct", "tax_rate", "revenue_net", "revenue_gross",
                "discount_amt", "cost_total", "gross_profit", "batch_id", "loaded_at"]
PARTITION_COLUMN = "month_year_key"

FACT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("sale_item_key", T.LongType()), ("item_id", T.LongType()), ("time_key", T.IntegerType()),
    ("product_key", T.LongType()), ("customer_key", T.LongType()), ("sale_code", T.StringType()),
    ("line_number", T.ShortType()), ("sale_channel", T.StringType()),
    ("payment_method", T.StringType()), ("quantity", T.IntegerType()),
    ("unit_price", T.DecimalType(10, 2)), ("discount_pct", T.DecimalType(5, 2)),
    ("tax_rate", T.DecimalType(5, 2)), ("revenue_net", T.DecimalType(12, 2)),
    ("revenue_gross", T.DecimalType(12, 2)), ("discount_amt", T.DecimalType(12, 2)),
    ("cost_total", T.DecimalType(12, 2)), ("gross_profit", T.DecimalType(12, 2)),
    ("batch_id", T.LongType()), ("loaded_at", T.TimestampNTZType()),
    (PARTITION_COLUMN, T.IntegerType())]])


def valid_values() -> Column:
    """Value checks of a loadable line (a null discount counts as 0)."""
    d = F.coalesce(F.col("discount_pct"), F.lit(0))
    return ((F.col("quantity") > 0) & (F.col("unit_price") >= 0)
            & d.between(0, 100) & F.col("tax_rate").between(0, 100))


def fact_candidates(lines: DataFrame, invoices: DataFrame, dim_time: DataFrame,
                    dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Stage lines joined to invoice, calendar and current dimension versions,
    with all fact columns except the surrogate key and batch columns."""
    inv = invoices.select("sale_id", "sale_code", "customer_id", "sale_date", "sale_channel",
                          "payment_method")
    cal = dim_time.select("time_key", F.col("full_date").alias("sale_date"), "month_year_key")
    prod = (dim_product.filter("is_current")
            .select("product_id", "product_key", F.col("cost_price").alias("_cost")))
    cust = dim_customer.filter("is_current").select("customer_id", "customer_key")
    headers = inv.join(cal, "sale_date").join(cust, "customer_id")
    j = lines.filter(valid_values()).join(headers, "sale_id").join(prod, "product_id")
    m = line_measures()
    cost_total, gross_profit = cost_and_profit(F.col("quantity"), m["line_net"], F.col("_cost"))
    return j.select(
        "item_id", "time_key", "product_key", "customer_key", "sale_code", "line_number",
        "sale_channel", "payment_method", "quantity", "unit_price",
        F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)")).cast("decimal(5,2)").alias("discount_pct"),
        "tax_rate",
        m["line_net"].alias("revenue_net"), m["line_total"].alias("revenue_gross"),
        m["line_discount"].alias("discount_amt"),
        cost_total.alias("cost_total"), gross_profit.alias("gross_profit"),
        PARTITION_COLUMN)


def finish_fact_rows(cands: DataFrame, start_key: int, batch_id: int, loaded_at) -> DataFrame:
    """Key new rows above ``start_key`` and stamp the batch.

    The key is the run's base (the largest existing key) plus the item id:
    unique (item ids are unique in a run), above every existing key, the same
    on any recomputation, and computed row by row, so the candidate join runs
    once, inside the write, with no global numbering pass."""
    keyed = cands.withColumn("sale_item_key", (F.lit(start_key) + F.col("item_id")).cast("bigint"))
    return keyed.select(*[c for c in FACT_COLUMNS if c not in ("batch_id", "loaded_at")],
                        F.lit(batch_id).cast("bigint").alias("batch_id"),
                        F.lit(str(loaded_at)).cast("timestamp_ntz").alias("loaded_at"),
                        PARTITION_COLUMN)


def fact_initial_rows(lines, invoices, dim_time, dim_product, dim_customer,
                      batch_id: int, loaded_at) -> DataFrame:
    return finish_fact_rows(fact_candidates(lines, invoices, dim_time, dim_product, dim_customer),
                            0, batch_id, loaded_at)


def item_bitmaps(items: DataFrame) -> DataFrame:
    """The item ids of ``items`` as one bitmap for each range of 32,768 ids: (id_range, ids)."""
    return (items.groupBy(F.bitmap_bucket_number("item_id").alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("item_id")).alias("ids")))


def without_stored(lines: DataFrame, index: DataFrame) -> DataFrame:
    """The lines whose item_id is in none of the bitmaps of ``index``.

    A bit for each stored id takes the place of the fact: the index of a quarter of a billion
    lines is still broadcast, so that neither fact nor lines are shuffled; beyond it
    Spark joins by id range."""
    stored = index.groupBy("id_range").agg(F.bitmap_or_agg("ids").alias("ids"))
    bit = F.bitmap_bit_position("item_id")
    byte = F.conv(F.hex(F.substring("ids", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_stored = F.getbit(byte, (bit % 8).cast("int")) == 1
    return (lines.withColumn("id_range", F.bitmap_bucket_number("item_id")).join(stored, "id_range", "left")
            .where(F.col("ids").isNull() | ~is_stored).drop("id_range", "ids"))


def fact_incremental_rows(index: DataFrame, lines, invoices, dim_time, dim_product, dim_customer,
                          batch_id: int, loaded_at, start_key: int) -> DataFrame:
    """Loadable lines whose item_id the fact lacks, by the ``index`` of those it
    has, keyed above every existing key."""
    return finish_fact_rows(fact_candidates(without_stored(lines, index), invoices, dim_time, dim_product,
                                            dim_customer), start_key, batch_id, loaded_at)


def fact_validate(lines, invoices, dim_time, dim_product, dim_customer) -> DataFrame:
    """Pre-load warnings: lines whose sale date has no calendar row, products
    of lines with no current version, invoice customers with no current
    version.  Stage lines are unique by item_id, so counting rows counts
    distinct lines.  The three counts are unioned as (name, value) rows and
    folded into one row by a conditional aggregate."""
    li = lines.select("item_id", "sale_id", "product_id")
    inv = invoices.select("sale_id", "sale_date", "customer_id")
    # Few invoices lack a calendar day. They are stored, so that their real size decides how the lines meet them.
    undated = inv.join(dim_time.select(F.col("full_date").alias("sale_date")), "sale_date", "left_anti").select("sale_id")
    spark, path = lines.sparkSession, new_run_dir(lines.sparkSession, "undated")
    undated.write.parquet(path)
    no_date = (li.join(spark.read.schema(undated.schema).parquet(path), "sale_id")
               .select(F.lit("lines_without_date").alias("what")))
    no_prod = (li.select("product_id").distinct()
               .join(dim_product.filter("is_current").select("product_id"), "product_id", "left_anti")
               .select(F.lit("products_without_version").alias("what")))
    no_cust = (inv.select("customer_id").distinct()
               .join(dim_customer.filter("is_current").select("customer_id"), "customer_id", "left_anti")
               .select(F.lit("customers_without_version").alias("what")))
    allw = no_date.unionByName(no_prod).unionByName(no_cust)
    names = ["lines_without_date", "products_without_version", "customers_without_version"]
    return allw.agg(*[F.count(F.when(F.col("what") == n, 1)).cast("bigint").alias(n) for n in names])
