"""Carrying newly loaded lines into a stored star schema, without rebuilding it.

The schema starts with the lines loaded before a cut-off; every later load day (UTC)
is one more batch.  A batch is cleaned, enriched and looked up by the rules of a full
build, and only its own lines are written.

A dimension is a registry that grows: a member gets the next free key when a batch
first has it, and keeps that key.  Products also have a count of lines for each of
their descriptions; batches add to the counts, and the description shown is the most
frequent one so far.

All tables of a load become current by one record.  A load stopped before that left
nothing behind that readers see, and is done again from its start with the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators import star
from tillroll.operators.enrichment import analytics_layer
from tillroll.operators.keys import dense_keys
from tillroll.plans.increments import CLEANED_SCHEMA, new_cleaned_lines
from tillroll.plans.incremental import load_day
from tillroll.schemas import FACT_COLUMNS, UNKNOWN_KEY, UNKNOWN_PRODUCT_DESCRIPTION
from tillroll.sources.storage import TableGroup

STAR_STEP = "daily_load_to_star"
FIRST_BATCH = "initial"
BATCH_LOG = (
    "batch string, audit_id bigint, pipeline_step string, source_rows bigint, output_rows bigint,"
    " rows_removed bigint, executed_at timestamp"
)
FACT_LAYOUT = ("date_key", "product_key", "customer_key", "country_key")


class StarLoad:
    """A star schema under ``target`` that takes in staged lines batch by batch."""

    def __init__(self, spark: SparkSession, staging: DataFrame, target: str, cut_off: dt.date):
        self.spark = spark
        day = load_day()
        early = day < F.lit(cut_off)
        self.staging = staging.select(
            "*",
            F.when(early, F.lit(FIRST_BATCH)).otherwise(F.date_format(day, "yyyy-MM-dd")).alias("_batch"),
            # Lines of the first batch have no day here and come before all others.
            F.struct(F.when(~early, day).alias("day"), "staging_id").alias("_order"),
        )
        self.tables = TableGroup(spark, target)

    def batches(self) -> dict[str, int]:
        """Lines of each batch in load order: a row for each day, bounded by the calendar."""
        rows = self.staging.groupBy("_batch").agg(F.count(F.lit(1)), F.min("_order").alias("first")).orderBy("first").collect()
        return {r[0]: r[1] for r in rows}

    def loaded(self) -> dict[str, int]:
        """The audit id of every loaded batch."""
        log = self.tables.appended("batches")
        return {} if log is None else dict(log.select("batch", "audit_id").collect())

    def load(self, batches: dict[str, int]) -> int:
        """Load several consecutive batches in one pass; returns how many were new.

        Equal to loading them one by one: of several copies the earliest stays, new
        members are numbered batch by batch, and each batch has its own audit row.
        """
        loaded = self.loaded()
        pending = {batch: lines for batch, lines in batches.items() if batch not in loaded}
        if not pending:
            return 0
        self.tables.stored = {}
        lines = self._store_lines(list(pending))
        dims = star.Dimensions(date=self._store_days(lines), **{name: self._store_members(lines, name) for name in MEMBERS})
        self._store_descriptions(lines, dims.product)
        fact = self.tables.store("fact_sales", star.fact_sales(lines, dims), FACT_LAYOUT)
        self._store_log(lines, fact, pending, max(loaded.values(), default=0))
        self.tables.record()
        return len(pending)

    def _store_lines(self, batches: list[str]) -> DataFrame:
        stored = self.tables.appended("analytics")
        if stored is None:
            stored = self.spark.createDataFrame([], CLEANED_SCHEMA)
        lines = self.staging.where(F.col("_batch").isin(batches))
        new = new_cleaned_lines(lines, stored, ("_batch", "_order"), order_by="_order")
        return self.tables.store("analytics", analytics_layer(new, ("_batch", "_order")))

    def _store_days(self, lines: DataFrame) -> DataFrame:
        days = star.dim_date(lines)
        known = self.tables.appended("dim_date")
        self.tables.store("dim_date", days if known is None else days.join(known, "date_key", "left_anti"))
        return self.tables.appended("dim_date")

    def _store_members(self, lines: DataFrame, name: str) -> DataFrame:
        """Give new members of a dimension the next free keys, by batch and then by value."""
        column, unknown, value, key = MEMBERS[name]
        table = f"{name}_keys"
        known = self.tables.appended(table)
        first = known is None
        if first:
            known = self.spark.createDataFrame([(UNKNOWN_KEY, unknown)], f"{key} int, {value} string")
        seen = (
            lines.where(F.col(column).isNotNull())
            .groupBy(fold(F.col(column)).alias("_fold"))
            .agg(F.min("_order")["day"].alias("_day"), F.min(column).alias(value))
        )
        new = seen.join(known.select(fold(F.col(value)).alias("_fold")), "_fold", "left_anti")
        start = known.agg(F.max(key)).first()[0] + 1
        numbered = dense_keys(new, [F.col("_day"), F.col("_fold")], key, start=start, key_type="int").select(key, value)
        self.tables.store(table, known.unionByName(numbered) if first else numbered)
        return self.tables.appended(table)

    def _store_descriptions(self, lines: DataFrame, products: DataFrame) -> None:
        """Add this load's counts, and store the text now shown for each product it has."""
        added = self.tables.store("description_counts", star.description_counts(lines))
        counts = self.tables.appended("description_counts").join(added.select("_fold").distinct(), "_fold", "left_semi")
        counts = counts.groupBy("_fold", "_dfold").agg(
            F.sum("_lines").alias("_lines"), F.min("_code").alias("_code"), F.min("_desc").alias("_desc")
        )
        keys = products.where(F.col("product_key") != UNKNOWN_KEY).select("product_key", fold(F.col("stock_code")).alias("_fold"))
        shown = star.winning_descriptions(counts).join(keys, "_fold").drop("_fold")
        self.tables.store("product_texts", shown.withColumn("load", F.lit(self.tables.loads() + 1)))

    def _store_log(self, lines: DataFrame, fact: DataFrame, sources: dict[str, int], last_id: int) -> None:
        dated = dict(lines.where(F.col("invoice_date").isNotNull()).groupBy("_batch").count().collect())
        if fact.count() != sum(dated.values()):
            raise ValueError(f"{sum(dated.values())} dated lines became {fact.count()} fact rows")
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (batch, last_id + number, STAR_STEP, source, dated.get(batch, 0), source - dated.get(batch, 0), now)
            for number, (batch, source) in enumerate(sources.items(), 1)
        ]
        self.tables.store("batches", self.spark.createDataFrame(rows, BATCH_LOG).coalesce(1))

    # -- the schema as loaded so far ------------------------------------------------

    def fact_sales(self) -> DataFrame:
        return self.tables.appended("fact_sales").select(*FACT_COLUMNS)

    def audit_log(self) -> DataFrame:
        return self.tables.appended("batches").drop("batch")

    def dimensions(self) -> star.Dimensions:
        """The dimensions; products show the text stored by the last load that had them."""
        keys = {name: self.tables.appended(f"{name}_keys") for name in MEMBERS}
        texts = self.tables.appended("product_texts").groupBy("product_key").agg(
            F.max_by(F.struct("stock_code", "product_description"), "load").alias("text")
        )
        unknown = F.when(F.col("product_key") == UNKNOWN_KEY, F.lit(UNKNOWN_PRODUCT_DESCRIPTION))
        keys["product"] = keys["product"].join(texts, "product_key", "left").select(
            "product_key",
            F.coalesce("text.stock_code", "stock_code").alias("stock_code"),
            F.coalesce(unknown, F.col("text.product_description")).alias("product_description"),
        )
        return star.Dimensions(date=self.tables.appended("dim_date"), **keys)


# For each dimension: the line's column, its unknown member, and the dimension's value and key.
MEMBERS = {dim: (column, unknown, value, key) for key, (column, unknown, dim, value) in star.LOOKUPS.items()}


def load_star(
    spark: SparkSession, staging: DataFrame, target: str, cut_off: dt.date = dt.date(2023, 10, 1), batches_per_pass: int = 1
) -> StarLoad:
    """Load every batch that ``target`` lacks, in order; the first one has a pass of its own."""
    schema = StarLoad(spark, staging, target, cut_off)
    batches = list(schema.batches().items())
    at = 0
    while at < len(batches):
        step = 1 if batches[at][0] == FIRST_BATCH else batches_per_pass
        schema.load(dict(batches[at : at + step]))
        at += step
    return schema
