"""Keep the sales fact current from invoice lines arriving as a stream.

Each micro-batch (``foreachBatch``):
  1. stores lines repeated inside the batch once (by item_id);
  2. drops lines already stored by earlier batches (anti-join reading only
     the sink's item_id column, earlier epochs only);
  3. sets aside lines failing the value checks (quarantine, with reason);
  4. keeps lines whose invoice is not known yet in a pending folder, so that
     they load once the invoice appears (pending lines are retried by every
     later batch, and at the end of a run that stops when the input is read);
  5. joins the rest to invoice, calendar and current dimension versions and
     writes them into the sink folder of its epoch.
Writes of an epoch overwrite that epoch's folder, so a batch replayed after a
failure replaces its own partial output, and the checkpoint makes a restart
resume after the last committed batch: no line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from martforge.plans.warehouse import path_exists

from martforge.plans.fact import fact_candidates
from martforge.plans.quarantine import value_check_failures, value_check_reason
from martforge.sources.schemas import SOURCE_SCHEMAS

STREAM_FACT_COLUMNS = ["item_id", "time_key", "product_key", "customer_key", "quantity",
                       "unit_price", "discount_pct", "tax_rate", "revenue_net", "revenue_gross",
                       "discount_amt", "cost_total", "gross_profit"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def read_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_bytes_per_trigger: int = 8 << 30) -> DataFrame:
    """invoice_lines files landing in ``folder`` (only names matching
    ``file_glob`` when given), oldest first.

    A batch takes files up to a size, however many they are: each batch reads all
    invoices, so a table of many small files would read them again for every file."""
    r = (spark.readStream.schema(SOURCE_SCHEMAS["invoice_lines"])
         .option("maxBytesPerTrigger", max_bytes_per_trigger)
         .option("latestFirst", "false"))
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(folder)


class FactStream:
    """A restartable stream of invoice lines into a fact folder."""

    def __init__(self, spark: SparkSession, invoices: DataFrame, dim_time: DataFrame,
                 dim_product: DataFrame, dim_customer: DataFrame, out_dir: str):
        self.spark = spark
        self.invoices = invoices
        self.dims = (dim_time, dim_product, dim_customer)
        self.out_dir = out_dir.rstrip("/")
        self.sink = f"{self.out_dir}/fact"
        self.late = f"{self.out_dir}/late"
        self.pending = f"{self.out_dir}/pending"
        self.quarantine = f"{self.out_dir}/quarantine"

    def _stored(self) -> DataFrame | None:
        """Everything loaded so far: by batches, and late at the end of runs."""
        sink, late = (_read_or_none(self.spark, p) for p in (self.sink, self.late))
        return sink if late is None else sink.unionByName(late)

    def _load(self, lines: DataFrame, folder: str, epoch: int) -> None:
        rows = fact_candidates(lines, self.invoices, *self.dims)
        rows.select(*STREAM_FACT_COLUMNS).write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")

    def retry_pending(self) -> None:
        """Load lines left pending by the last batch whose invoice is known by now.

        The last epoch's late rows are written anew each time, so a repeated call stores no line twice."""
        pending = _read_or_none(self.spark, self.pending)
        last = None if pending is None else pending.agg(F.max("epoch")).first()[0]
        if last is not None:
            self._load(pending.filter(F.col("epoch") == last).drop("epoch"), self.late, last)

    def _earlier(self, path: str, epoch: int) -> DataFrame | None:
        df = _read_or_none(self.spark, path)
        return None if df is None else df.filter(F.col("epoch") < epoch)

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        lines = batch
        pend = self._earlier(self.pending, epoch)
        if pend is not None:
            # pending lines of the latest epoch that wrote them (each epoch
            # rewrites the whole pending set)
            last = pend.agg(F.max("epoch")).first()[0]
            if last is not None:
                lines = lines.unionByName(pend.filter(F.col("epoch") == last).drop("epoch"))
        stored = self._stored()
        if stored is not None:
            lines = lines.join(stored.filter(F.col("epoch") < epoch).select("item_id"), "item_id", "left_anti")
        # Repeated lines are copies, so each output drops them after it took its few or many lines.
        reason = value_check_reason()
        (value_check_failures(lines).dropDuplicates(["item_id"]).withColumn("epoch", F.lit(epoch))
         .write.mode("overwrite").parquet(f"{self.quarantine}/epoch={epoch}"))
        good = lines.filter(reason.isNull())
        waiting = good.join(self.invoices.select("sale_id"), "sale_id", "left_anti").dropDuplicates(["item_id"])
        waiting.write.mode("overwrite").parquet(f"{self.pending}/epoch={epoch}")
        # The join to the invoices leaves out the waiting lines.
        self._load(good.dropDuplicates(["item_id"]), self.sink, epoch)

    def run(self, source: DataFrame, checkpoint: str, available_now: bool = True):
        q = (source.writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", checkpoint))
        q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
        query = q.start()
        if available_now:
            query.awaitTermination()
            self.retry_pending()
        return query

    def result(self) -> DataFrame:
        df = self._stored()
        if df is None:
            return self.spark.createDataFrame([], "item_id bigint").limit(0)
        return df.select(*STREAM_FACT_COLUMNS)
