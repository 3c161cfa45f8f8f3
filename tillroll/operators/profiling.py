"""Profiling of raw and staged invoice lines.

The raw profiling frame is the eight business columns with '' turned into
NULL; nothing is trimmed and text compares case-sensitively, as an
exploratory look at the export sees it.  Every profile is one aggregation
pass (the duplicate metrics add one grouping shuffle); wide one-row results
are turned into (metric, value) rows with ``stack`` on the driver-free
aggregated row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import percent
from tillroll.functions.text import blank_to_null, empty_to_null
from tillroll.schemas import BUSINESS_COLUMNS, TEXT_COLUMNS


def raw_lines(invoice_lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Business columns with exactly-empty text as NULL (no trimming, no folding)."""
    return invoice_lines.select(
        *keep,
        *[empty_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in BUSINESS_COLUMNS],
    )


def _customer_number(text: Column) -> Column:
    """A customer id text read as a whole number, NULL unless it is one."""
    trimmed = F.btrim(text, F.lit(" \t"))
    digits = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def standardize_columns(invoice_lines: DataFrame) -> DataFrame:
    """The raw profiling frame with the customer id as a nullable whole number."""
    raw = raw_lines(invoice_lines)
    return raw.withColumn("customer_id", _customer_number(F.col("customer_id")))


def preview(df: DataFrame, n: int = 10, order_by: str = "line_id", columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-k, no full sort)."""
    picked = df.orderBy(order_by).limit(n)
    return picked.select(*columns) if columns else picked


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def _stack(wide: DataFrame, names: Sequence[str], label: str, value: str, extra: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row wide aggregate into (label, value, *extra) rows, in ``names`` order."""
    cols = [label, value, *extra]
    structs = [
        F.struct(
            F.lit(n).alias(label),
            F.col(n).cast("bigint").alias(value),
            *[F.col(f"{n}__{e}").alias(e) for e in extra],
        )
        for n in names
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_m")).select(*[f"_m.{c}" for c in cols])


def missing_profile(invoice_lines: DataFrame) -> DataFrame:
    """Missing (NULL or exactly '') values per business column and their share."""
    total = F.count(F.lit(1))
    aggs = []
    for c in BUSINESS_COLUMNS:
        missing = F.col(c).isNull() | (F.col(c) == "") if c in TEXT_COLUMNS else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(c))
        aggs.append(percent(F.count_if(missing), total, half_even=True).alias(f"{c}__missing_percentage"))
    wide = invoice_lines.agg(*aggs)
    return _stack(wide, BUSINESS_COLUMNS, "column_name", "missing_count", ["missing_percentage"])


def blank_profile(staging: DataFrame) -> DataFrame:
    """Customer ids and descriptions that are NULL or empty after trimming spaces."""
    return staging.agg(
        F.count_if(blank_to_null("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(blank_to_null("description").isNull()).alias("missing_description"),
    )


def _copy_groups(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_summary(invoice_lines: DataFrame) -> DataFrame:
    """Lines beyond the first of each exact eight-column group (NULL equals NULL)."""
    groups = _copy_groups(raw_lines(invoice_lines, keep=()))
    counted = groups.agg(
        F.sum("_n").alias("_lines"), F.sum(F.col("_n") - 1).alias("duplicate_rows")
    )
    return counted.select(
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        percent(F.col("duplicate_rows"), F.col("_lines"), half_even=True).alias("duplicate_percentage"),
    )


def duplicate_rows(invoice_lines: DataFrame) -> DataFrame:
    """Every line of a group of exact repeats, with the group's size.

    Group sizes come from a hash aggregate; lines are matched back to groups
    of two or more with a skew-safe join, so a huge group is not one task.
    """
    raw = raw_lines(invoice_lines).withColumn("_grp", F.struct(*BUSINESS_COLUMNS))
    sizes = (
        raw.groupBy("_grp")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    members = raw.select("line_id", "_grp").join(sizes, "_grp")
    return members.join(invoice_lines, "line_id").select(
        "line_id", *BUSINESS_COLUMNS, "group_size"
    )


def numeric_checks() -> list[tuple[str, Column]]:
    return [
        ("negative_quantity", F.col("quantity") < 0),
        ("zero_quantity", F.col("quantity") == 0),
        ("negative_unit_price", F.col("unit_price") < 0),
        ("zero_unit_price", F.col("unit_price") == 0),
    ]


def numeric_anomalies(df: DataFrame) -> DataFrame:
    checks = numeric_checks()
    wide = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    return _stack(wide, [n for n, _ in checks], "check_name", "row_count")


def _cancelled(c: str = "invoice_no") -> Column:
    """Case-sensitive: starts with upper-case 'C'; NULL is not cancelled."""
    return F.coalesce(F.col(c).startswith("C"), F.lit(False))


def cancellation_profile(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(_cancelled()).alias("cancelled_rows"),
        F.count_distinct(F.when(_cancelled(), F.col("invoice_no"))).alias("cancelled_invoices"),
    )


def date_range(df: DataFrame) -> DataFrame:
    return df.agg(
        F.min("invoice_date").alias("earliest_transaction"),
        F.max("invoice_date").alias("latest_transaction"),
    )


CARDINALITY_METRICS = (
    ("unique_invoices", "invoice_no"),
    ("unique_products", "stock_code"),
    ("unique_customers", "customer_id"),
    ("unique_countries", "country"),
)


def cardinality_profile(invoice_lines: DataFrame) -> DataFrame:
    raw = raw_lines(invoice_lines, keep=())
    wide = raw.agg(*[F.count_distinct(c).alias(m) for m, c in CARDINALITY_METRICS])
    return _stack(wide, [m for m, _ in CARDINALITY_METRICS], "metric", "unique_count")


# The fourteen metrics of the data-quality report, in report order.
QUALITY_METRICS = (
    "Total rows",
    "Total columns",
    "Exact duplicate rows",
    "Missing customer IDs",
    "Missing descriptions",
    "Negative quantities",
    "Zero quantities",
    "Negative unit prices",
    "Zero unit prices",
    "Cancelled transaction rows",
    "Unique invoices",
    "Unique products",
    "Unique customers",
    "Unique countries",
)


def quality_report(invoice_lines: DataFrame) -> DataFrame:
    """The fourteen-metric report from one grouping pass.

    Lines are grouped by all eight columns once; every count is then a sum
    weighted by group size, and distinct counts are unaffected by grouping.
    """
    groups = _copy_groups(raw_lines(invoice_lines, keep=()))
    n = F.col("_n")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    wide = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("Total rows"),
        F.lit(len(BUSINESS_COLUMNS)).alias("Total columns"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("Exact duplicate rows"),
        weighted(F.col("customer_id").isNull()).alias("Missing customer IDs"),
        weighted(F.col("description").isNull()).alias("Missing descriptions"),
        weighted(F.col("quantity") < 0).alias("Negative quantities"),
        weighted(F.col("quantity") == 0).alias("Zero quantities"),
        weighted(F.col("unit_price") < 0).alias("Negative unit prices"),
        weighted(F.col("unit_price") == 0).alias("Zero unit prices"),
        weighted(_cancelled()).alias("Cancelled transaction rows"),
        F.count_distinct("invoice_no").alias("Unique invoices"),
        F.count_distinct("stock_code").alias("Unique products"),
        F.count_distinct("customer_id").alias("Unique customers"),
        F.count_distinct("country").alias("Unique countries"),
    )
    return _stack(wide, QUALITY_METRICS, "metric", "value")
