"""Star schema: four dimensions and the sales fact, built from the analytics layer.

Dimension members are compared ignoring letter case and shown by their
smallest spelling.  Key 1 of the product, customer and country dimensions is
the unknown member, which also absorbs a real value equal to it; the other
members are numbered 2, 3, ... in order of their upper-cased value with the
skew-safe ``dense_keys``.  The date dimension holds only observed days and
its key is the day itself as yyyyMMdd, so the fact derives ``date_key``
without a join.

Fact loading looks each line up in the three other dimensions.  They are stored
as Parquet tables, so Spark knows their size in bytes: small ones are broadcast,
larger ones joined by a shuffle whose oversized partitions Spark splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_key, day_name, is_weekend, month_name
from tillroll.functions.text import fold
from tillroll.operators.keys import dense_keys
from tillroll.runtime import materialize_table
from tillroll.schemas import (
    DIM_DATE_COLUMNS,
    FACT_COLUMNS,
    UNAVAILABLE_DESCRIPTION,
    UNKNOWN_COUNTRY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_KEY,
    UNKNOWN_PRODUCT_CODE,
    UNKNOWN_PRODUCT_DESCRIPTION,
)


def dim_date(analytics: DataFrame) -> DataFrame:
    """One row per observed invoice day; no unknown member."""
    d = F.col("full_date")
    days = (
        analytics.select(F.col("invoice_date_only").alias("full_date"))
        .where(d.isNotNull())
        .distinct()
    )
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("calendar_year"),
        F.quarter(d).cast("tinyint").alias("calendar_quarter"),
        F.month(d).cast("tinyint").alias("calendar_month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).cast("tinyint").alias("week_of_year"),
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        day_name(d).alias("day_name"),
        F.dayofweek(d).cast("tinyint").alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    ).select(*DIM_DATE_COLUMNS)


def _numbered_members(
    members: DataFrame, fold_col: str, key: str, value: str, unknown: DataFrame
) -> DataFrame:
    """Number folded members 2, 3, ... and put the unknown member first."""
    numbered = dense_keys(members, [F.col(fold_col)], key, start=UNKNOWN_KEY + 1, key_type="int")
    return unknown.unionByName(numbered.select(key, value))


def _distinct_members(analytics: DataFrame, column: str, value: str, unknown_value: str) -> DataFrame:
    v = F.col(column)
    return (
        analytics.where(v.isNotNull())
        .groupBy(fold(v).alias("_fold"))
        .agg(F.min(v).alias(value))
        .where(F.col("_fold") != F.upper(F.lit(unknown_value)))
    )


def dim_customer(analytics: DataFrame) -> DataFrame:
    spark = analytics.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("customer_key"),
        F.lit(UNKNOWN_CUSTOMER).alias("customer_id"),
    )
    members = _distinct_members(analytics, "customer_id", "customer_id", UNKNOWN_CUSTOMER)
    return _numbered_members(members, "_fold", "customer_key", "customer_id", unknown)


def dim_country(analytics: DataFrame) -> DataFrame:
    spark = analytics.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("country_key"),
        F.lit(UNKNOWN_COUNTRY).alias("country_name"),
    )
    members = _distinct_members(analytics, "country", "country_name", UNKNOWN_COUNTRY)
    return _numbered_members(members, "_fold", "country_key", "country_name", unknown)


def description_counts(analytics: DataFrame) -> DataFrame:
    """Lines per folded stock code and folded description, with the smallest spelling of each.

    Counts of several sets of lines can be put together before a winner is chosen.
    """
    code, desc = F.col("stock_code"), F.col("product_description")
    return (
        analytics.where(code.isNotNull())
        .groupBy(fold(code).alias("_fold"), fold(desc).alias("_dfold"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.min(code).alias("_code"),
            F.min(desc).alias("_desc"),
        )
    )


def winning_descriptions(counts: DataFrame) -> DataFrame:
    """Per folded stock code: its smallest spelling and its most frequent description.

    The highest count wins and ties go to the smaller folded description, with NULL
    smallest.  A winning NULL reads 'Description Unavailable'.
    """
    per_code = Window.partitionBy("_fold")
    ranked = counts.withColumn(
        "_rank",
        F.row_number().over(
            per_code.orderBy(F.desc("_lines"), F.asc_nulls_first("_dfold"))
        ),
    ).withColumn("stock_code", F.min("_code").over(per_code))
    return ranked.where(F.col("_rank") == 1).select(
        "_fold",
        "stock_code",
        F.coalesce(F.col("_desc"), F.lit(UNAVAILABLE_DESCRIPTION)).alias("product_description"),
    )


def product_descriptions(analytics: DataFrame) -> DataFrame:
    """The code and description shown for each product; lines of every status count."""
    return winning_descriptions(description_counts(analytics))


def dim_product(analytics: DataFrame) -> DataFrame:
    spark = analytics.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("product_key"),
        F.lit(UNKNOWN_PRODUCT_CODE).alias("stock_code"),
        F.lit(UNKNOWN_PRODUCT_DESCRIPTION).alias("product_description"),
    )
    members = product_descriptions(analytics).where(
        F.col("_fold") != F.lit(UNKNOWN_PRODUCT_CODE.upper())
    )
    numbered = dense_keys(members, [F.col("_fold")], "product_key", start=UNKNOWN_KEY + 1, key_type="int")
    return unknown.unionByName(numbered.select("product_key", "stock_code", "product_description"))


def description_conflicts(analytics: DataFrame, n: int = 20) -> DataFrame:
    """Codes carrying the most distinct descriptions (folded), top ``n``."""
    code, desc = F.col("stock_code"), F.col("product_description")
    return (
        analytics.where(code.isNotNull())
        .groupBy(fold(code).alias("_fold"))
        .agg(
            F.min(code).alias("stock_code"),
            F.count_distinct(fold(desc)).alias("description_count"),
        )
        .where(F.col("description_count") > 1)
        .orderBy(F.desc("description_count"), F.asc("_fold"))
        .limit(n)
        .select("stock_code", "description_count")
    )


@dataclass(frozen=True)
class Dimensions:
    date: DataFrame
    product: DataFrame
    customer: DataFrame
    country: DataFrame


class StoredDimensions:
    """The four dimensions of an analytics layer, each built and stored when first read."""

    def __init__(self, analytics: DataFrame):
        self.analytics = analytics

    @cached_property
    def date(self) -> DataFrame:
        return materialize_table(dim_date(self.analytics), "dim-date")

    @cached_property
    def product(self) -> DataFrame:
        return materialize_table(dim_product(self.analytics), "dim-product")

    @cached_property
    def customer(self) -> DataFrame:
        return materialize_table(dim_customer(self.analytics), "dim-customer")

    @cached_property
    def country(self) -> DataFrame:
        return materialize_table(dim_country(self.analytics), "dim-country")


def attach_key(
    lines: DataFrame,
    value: Column,
    dim: DataFrame,
    dim_value: str,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lines`` to ``dim`` on folded ``value`` = folded ``dim_value``, adding ``key``.
"""
    lookup = dim.select(fold(F.col(dim_value)).alias("_lookup"), F.col(key))
    keyed = lines.withColumn("_lookup", fold(value))
    return keyed.join(lookup, "_lookup", how).drop("_lookup")


# For each key of the fact: the line's column, its unknown member, and the dimension.
LOOKUPS = {
    "product_key": ("stock_code", UNKNOWN_PRODUCT_CODE, "product", "stock_code"),
    "customer_key": ("customer_id", UNKNOWN_CUSTOMER, "customer", "customer_id"),
    "country_key": ("country", UNKNOWN_COUNTRY, "country", "country_name"),
}


def fact_sales(
    analytics: DataFrame, dims: Dimensions | StoredDimensions, keys: Sequence[str] = tuple(LOOKUPS)
) -> DataFrame:
    """Dated analytics lines with their dimension keys; undated lines are left out.

    A NULL code, customer or country is looked up as its unknown member.  Readers
    that need only some of the keys name them in ``keys`` and spare the others'
    joins; the columns of those are absent.
    """
    keyed = analytics.where(F.col("invoice_date").isNotNull())
    for key in keys:
        column, unknown, dim, value = LOOKUPS[key]
        keyed = attach_key(keyed, F.coalesce(F.col(column), F.lit(unknown)), getattr(dims, dim), value, key)
    columns = {
        "sales_key": F.col("analytics_id"),
        "source_analytics_id": F.col("analytics_id"),
        "date_key": date_key("invoice_date_only"),
        "invoice_datetime": F.col("invoice_date"),
        "created_at": F.current_timestamp(),
    }
    wanted = [c for c in FACT_COLUMNS if c not in LOOKUPS or c in keys]
    return keyed.select(*[(columns.get(c, F.col(c))).alias(c) for c in wanted])


def lookup_keys(analytics: DataFrame, dims: Dimensions, product_fallback: bool = False) -> DataFrame:
    """Pre-load lookup of every analytics line, NULL where a dimension has no match.

    Without ``product_fallback`` a NULL stock code finds nothing, as the
    pre-load check does; customer and country fall back to their unknown
    members.
    """
    code = F.col("stock_code")
    if product_fallback:
        code = F.coalesce(code, F.lit(UNKNOWN_PRODUCT_CODE))
    dates = dims.date.select(F.col("date_key").alias("_date_lookup"), F.col("date_key"))
    keyed = analytics.withColumn("_date_lookup", date_key("invoice_date_only"))
    keyed = keyed.join(dates, "_date_lookup", "left").drop("_date_lookup")
    keyed = attach_key(keyed, code, dims.product, "stock_code", "product_key", how="left")
    keyed = attach_key(
        keyed,
        F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER)),
        dims.customer,
        "customer_id",
        "customer_key",
        how="left",
    )
    return attach_key(
        keyed,
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)),
        dims.country,
        "country_name",
        "country_key",
        how="left",
    )


def key_lookup(analytics: DataFrame, dims: Dimensions) -> DataFrame:
    return lookup_keys(analytics, dims).select(
        "analytics_id",
        "invoice_no",
        "date_key",
        "product_key",
        "customer_key",
        "country_key",
        "quantity",
        "unit_price",
        "transaction_value",
    )
