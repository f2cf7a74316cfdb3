"""The stored star follows its source, percentages are rounded once, and a change on
the day of the initial build belongs to the first version."""

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans.reports import ratio_pct


def test_report_changes_with_a_table_under_the_same_path(spark, data_dir, tmp_path):
    folder = str(tmp_path / "retail")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), folder, copy_function=shutil.copyfile)
    before = jobs.fact_sales_initial(spark, folder).count()
    half = spark.read.parquet(f"{folder}/invoice_lines.parquet").where("item_id % 2 = 0").toPandas()
    half.to_parquet(f"{folder}/invoice_lines.parquet", coerce_timestamps="us")
    assert 0 < jobs.fact_sales_initial(spark, folder).count() < before


def test_percentages_are_rounded_once(spark):
    row = spark.sql("""select cast(1234499999960.00 as decimal(33,2)) a, cast(10000000000000.00 as decimal(38,2)) b,
                              cast(-5 as decimal(12,2)) c, cast(400 as decimal(12,2)) d, cast(0 as decimal(12,2)) z""")
    got = row.select(ratio_pct(F.col("a"), F.col("b")), ratio_pct(F.col("c"), F.col("d")), ratio_pct(F.col("c"), F.col("z"))).first()
    assert tuple(got) == (Decimal("12.34"), Decimal("-1.25"), None)
