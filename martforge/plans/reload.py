"""Before and after a reload: what a fresh star would lose, and taking back a bad load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.calendar import calendar_rows
from martforge.plans.dims import customer_source, product_source
from martforge.plans.fact import fact_candidates

#: Columns that differ between two loads of the same rows.
LOAD_COLUMNS = ["sale_item_key", "product_key", "customer_key", "batch_id", "loaded_at"]


def rebuild_preview(fact: DataFrame, stage: dict[str, DataFrame], as_of, calendar_start, calendar_end) -> DataFrame:
    """Per month of ``fact``: the lines that a first load of ``stage`` at ``as_of`` would lose, and both profits.

    A first load knows only members active now, with their latest costs.  Its lines are worked out but
    not stored, and nothing published changes."""
    version = {"is_current": F.lit(True)}
    products = product_source(stage["products"], stage["subcategories"], stage["categories"]).withColumns({**version, "product_key": F.lit(0)})
    customers = customer_source(stage["customers"], stage["regions"], as_of).withColumns({**version, "customer_key": F.lit(0)})
    calendar = calendar_rows(fact.sparkSession, calendar_start, calendar_end)
    fresh = (fact_candidates(stage["invoice_lines"], stage["invoices"], calendar, products, customers)
             .select("item_id", F.struct("revenue_net", "cost_total", "gross_profit").alias("fresh")))
    both = fact.select("item_id", "month_year_key", "revenue_net", "cost_total", "gross_profit").join(fresh, "item_id", "left")
    kept = F.col("fresh").isNotNull()
    money = lambda total, name: total.cast("decimal(22,2)").alias(name)
    return both.groupBy("month_year_key").agg(
        F.count("*").alias("lines_now"), F.count_if(~kept).alias("lines_lost"),
        F.count_if(kept & ~F.col("cost_total").eqNullSafe(F.col("fresh.cost_total"))).alias("cost_changed"),
        money(F.sum("revenue_net"), "te_ardhura_now"), money(F.coalesce(F.sum("fresh.revenue_net"), F.lit(0)), "te_ardhura_rebuilt"),
        money(F.sum("gross_profit"), "fitimi_now"), money(F.sum("fresh.gross_profit"), "fitimi_rebuilt"))


#: Groups into which rows are dealt by their hash to find where two tables differ.
DIGESTS = 16_384


def differing_rows(one: DataFrame, other: DataFrame) -> int:
    """How many rows only one of two tables has; repeated rows count as often as they are surplus, nulls are equal.

    Both tables are first reduced to digests of groups of rows, which Spark combines before the
    shuffle; only rows of groups that differ are then compared as a whole."""
    signed = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(-1)))
    # Nulls are told apart from each other, because a hash passes over them.
    columns = [x for c in one.columns for x in (F.col(c).isNull(), F.col(c))]
    signed = signed.withColumn("_group", F.pmod(F.hash(*columns), F.lit(DIGESTS)))
    digest = F.sum(F.xxhash64(*columns).cast("decimal(38,0)") * F.col("_side"))
    differing = (signed.groupBy("_group").agg(F.sum("_side").alias("_rows"), digest.alias("_digest"))
                 .where("_rows <> 0 or _digest <> 0").select("_group"))
    signed = signed.join(F.broadcast(differing), "_group", "left_semi")
    surplus = signed.groupBy(*one.columns).agg(F.abs(F.sum("_side")).alias("n"))
    return surplus.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
