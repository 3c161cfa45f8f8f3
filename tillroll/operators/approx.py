"""Approximate distinct counts for very large inputs.

HyperLogLog++ sketches (``approx_count_distinct``) are merged map-side, so a
distinct count costs one small partial aggregate per task instead of a
shuffle of every distinct value.  A relative standard deviation of 1% keeps
estimates well within 5% of the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators.star import Dimensions

RELATIVE_SD = 0.01
# Base-2 logarithm of a stored sketch's registers: 16 KB, relative standard deviation below 1%.
SKETCH_SIZE = 14

CLEANED_METRICS = (
    ("invoices", "invoice_no"),
    ("products", "stock_code"),
    ("customers", "customer_id"),
    ("countries", "country"),
)


def approx_cardinality_profile(cleaned: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    wide = cleaned.agg(
        *[F.approx_count_distinct(fold(F.col(c)), rsd).alias(m) for m, c in CLEANED_METRICS]
    )
    rows = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("approx_count"))
        for m, _ in CLEANED_METRICS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_m")).select("_m.metric", "_m.approx_count")


def approx_country_customers(fact: DataFrame, dims: Dimensions, rsd: float = RELATIVE_SD) -> DataFrame:
    identified = F.when(F.col("has_customer_id") == 1, F.col("customer_key"))
    per_key = fact.groupBy("country_key").agg(
        F.approx_count_distinct(identified, rsd).cast("double").alias("approx_customers")
    )
    return per_key.join(dims.country, "country_key").select(
        "country_name", "approx_customers"
    )


def monthly_sketches(analytics: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct values per calendar month and metric."""
    sketches = [F.hll_sketch_agg(fold(column), F.lit(SKETCH_SIZE)).alias(metric) for metric, column in CLEANED_METRICS]
    months = analytics.where("invoice_date is not null").groupBy(F.trunc("invoice_date", "month").alias("month")).agg(*sketches)
    return months.unpivot("month", [metric for metric, _ in CLEANED_METRICS], "metric", "sketch")


def distinct_counts_by_span(sketches: DataFrame) -> DataFrame:
    """Approximate distinct counts of every span of months, from their stored summaries alone.

    A span grows month by month from its first one, each merged into those before.
    """
    firsts = sketches.select("metric", F.col("month").alias("first_month"))
    spans = firsts.join(sketches, "metric").where("first_month <= month")
    so_far = Window.partitionBy("metric", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sketch").over(so_far)
    return spans.select(
        "metric", "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(merged).cast("double").alias("approx_count")
    )
