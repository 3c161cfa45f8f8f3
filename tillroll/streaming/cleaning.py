"""Structured Streaming: clean staged lines as they land, with running totals.

Staged lines arrive as Parquet files in a landing folder, in load order.  A
file-source stream reads them (``files_per_batch`` bounds each micro-batch;
with None, it takes all that has landed), and ``foreachBatch`` hands every micro-batch to
``new_cleaned_lines``, which drops copies of any line stored by an earlier
batch (however long before) or of a lower load id in the same batch.

Exactly-once results come from two records: the stream checkpoint (which
micro-batch covers which files) and the batch manifest of the output layer
(which micro-batches have committed).  A micro-batch replayed after a restart
finds its id in the manifest and writes nothing, and the copies it checks
against are only those of earlier batch ids, so a replay computes the same
rows.  Optional running aggregates — monthly revenue and quality-flag counts —
are written per batch beside the cleaned rows, in the same commit, and the
current totals are the sum over committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.operators.enrichment import analytics_layer
from tillroll.plans.increments import CLEANED_SCHEMA, BatchedLayer, batch_label, new_cleaned_lines
from tillroll.schemas import BUSINESS_COLUMNS, CLEANED_COLUMNS

STAGED_SCHEMA = (
    "line_id bigint, invoice_no string, stock_code string, description string, quantity int,"
    " invoice_date timestamp_ntz, unit_price decimal(12,4), customer_id string, country string,"
    " imported_at timestamp, source_file string"
)
MONTHLY_SCHEMA = (
    "calendar_year smallint, calendar_month tinyint, month_name string,"
    " completed_revenue decimal(38,4), cancelled_value decimal(38,4), net_revenue decimal(38,4)"
)
FLAGS_SCHEMA = "data_quality_flag string, total_rows bigint"


def monthly_deltas(cleaned: DataFrame) -> DataFrame:
    """Exact monthly sums of new cleaned lines that would enter the fact (dated lines)."""
    analytics = analytics_layer(cleaned).where(F.col("invoice_date").isNotNull())
    return analytics.groupBy(
        F.col("sales_year").alias("calendar_year"),
        F.col("sales_month").alias("calendar_month"),
        F.col("sales_month_name").alias("month_name"),
    ).agg(
        F.sum("completed_revenue").cast("decimal(38,4)").alias("completed_revenue"),
        F.sum("cancelled_value").cast("decimal(38,4)").alias("cancelled_value"),
        F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
    )


def flag_deltas(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("total_rows"))


class CleaningStream:
    """A stream from a landing folder into a batched cleaned layer under ``target``."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        target: str,
        files_per_batch: int | None = 1,
        monthly: bool = False,
        flags: bool = False,
    ):
        self.spark = spark
        self.landing = landing
        self.layer = BatchedLayer(spark, f"{target.rstrip('/')}/layer")
        self.checkpoint = f"{target.rstrip('/')}/_stream_checkpoint"
        self.files_per_batch = files_per_batch
        self.monthly = monthly
        self.flags = flags

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if label in self.layer.committed():
            return
        stored = self.layer.read("cleaned", CLEANED_SCHEMA, before=label)
        staged = batch.select(F.col("line_id").alias("staging_id"), *BUSINESS_COLUMNS)
        sums = {"monthly": monthly_deltas} if self.monthly else {}
        if self.flags:
            sums["flags"] = flag_deltas
        self.layer.write(label, "cleaned", new_cleaned_lines(staged, stored), sums)

    def run_available(self) -> None:
        """Process every file that has landed, in micro-batches, then stop."""
        reader = self.spark.readStream.schema(STAGED_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        query = (
            reader.parquet(self.landing)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def cleaned(self) -> DataFrame:
        return self.layer.read("cleaned", CLEANED_SCHEMA).select(*CLEANED_COLUMNS)

    def monthly_revenue(self) -> DataFrame:
        deltas = self.layer.read("monthly", MONTHLY_SCHEMA)
        return deltas.groupBy("calendar_year", "calendar_month", "month_name").agg(
            round_money(F.sum("completed_revenue")).alias("completed_revenue"),
            round_money(F.sum("cancelled_value")).alias("cancelled_value"),
            round_money(F.sum("net_revenue")).alias("net_revenue"),
        )

    def quality_counts(self) -> DataFrame:
        deltas = self.layer.read("flags", FLAGS_SCHEMA)
        return deltas.groupBy("data_quality_flag").agg(
            F.sum("total_rows").cast("bigint").alias("total_rows")
        )
