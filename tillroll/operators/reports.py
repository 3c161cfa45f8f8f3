"""Business reports over the star schema and the analytics layer.

Reports aggregate by surrogate key first and join the (small, size-checked)
dimension afterwards, so line-level rows never cross a shuffle with their
dimension attributes.  Money is summed exactly and rounded to 2 places,
halves away from zero, after summing.  Invoice numbers are compared ignoring
letter case.  Windows run only over already-aggregated rows (months), never
over lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent, round_money, signed_percent
from tillroll.functions.text import fold
from tillroll.operators.star import Dimensions


def _invoice() -> Column:
    return fold(F.col("invoice_no"))


def _month_lines(fact: DataFrame, dims: Dimensions) -> DataFrame:
    months = dims.date.select("date_key", "calendar_year", "calendar_month", "month_name")
    return fact.join(months, "date_key")


def sales_kpis(fact: DataFrame) -> DataFrame:
    completed = F.col("is_completed") == 1
    return fact.agg(
        round_money(F.sum("completed_revenue")).alias("total_completed_revenue"),
        round_money(F.sum("net_revenue")).alias("total_net_revenue"),
        F.count_distinct(F.when(completed, _invoice())).alias("completed_invoices"),
        F.sum(F.when(completed, F.col("quantity"))).cast("bigint").alias("units_sold"),
        F.count_distinct(F.when(F.col("has_customer_id") == 1, F.col("customer_key"))).alias(
            "identified_customers"
        ),
    )


def _monthly_sums(fact: DataFrame, dims: Dimensions) -> DataFrame:
    return _month_lines(fact, dims).groupBy("calendar_year", "calendar_month", "month_name").agg(
        F.sum("completed_revenue").alias("completed_revenue"),
        F.sum("cancelled_value").alias("cancelled_value"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def monthly_revenue(fact: DataFrame, dims: Dimensions) -> DataFrame:
    return _monthly_sums(fact, dims).select(
        "calendar_year",
        "calendar_month",
        "month_name",
        round_money("completed_revenue").alias("completed_revenue"),
        round_money("cancelled_value").alias("cancelled_value"),
        round_money("net_revenue").alias("net_revenue"),
    ).orderBy("calendar_year", "calendar_month")


def monthly_growth(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Net revenue against the previous month that has lines (gaps skipped).

    The look-back window is unpartitioned, which is safe only because it runs
    over one row per month.
    """
    months = _monthly_sums(fact, dims).select(
        "calendar_year", "calendar_month", "month_name", "net_revenue"
    )
    previous = F.lag("net_revenue").over(Window.orderBy("calendar_year", "calendar_month"))
    with_prev = months.withColumn("_prev", previous)
    growth = signed_percent(F.col("net_revenue") - F.col("_prev"), F.col("_prev"))
    return with_prev.select(
        "calendar_year",
        "calendar_month",
        "month_name",
        round_money("net_revenue").alias("total_net_revenue"),
        round_money("_prev").alias("previous_month_revenue"),
        growth.alias("growth_percentage"),
    ).orderBy("calendar_year", "calendar_month")


def country_performance(fact: DataFrame, dims: Dimensions) -> DataFrame:
    per_key = fact.groupBy("country_key").agg(
        F.sum("net_revenue").alias("_net"),
        F.count_distinct(_invoice()).alias("total_invoices"),
        F.count_distinct(F.when(F.col("has_customer_id") == 1, F.col("customer_key"))).alias(
            "identified_customers"
        ),
    )
    return (
        per_key.join(dims.country, "country_key")
        .select(
            "country_name",
            round_money("_net").alias("total_net_revenue"),
            "total_invoices",
            "identified_customers",
        )
        .orderBy(F.desc("total_net_revenue"), "country_name")
    )


def top_products(fact: DataFrame, dims: Dimensions, n: int = 10) -> DataFrame:
    """Best sellers by completed revenue, completed lines only; top-k before the join."""
    ranked = (
        fact.where(F.col("is_completed") == 1)
        .groupBy("product_key")
        .agg(
            round_money(F.sum("completed_revenue")).alias("completed_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
        .orderBy(F.desc("completed_revenue"), "product_key")
        .limit(n)
    )
    return (
        ranked.join(dims.product, "product_key")
        .select("product_key", "stock_code", "product_description", "completed_revenue", "units_sold")
        .orderBy(F.desc("completed_revenue"), "product_key")
    )


def product_revenue(fact: DataFrame, dims: Dimensions, n: int = 20) -> DataFrame:
    """Products by completed revenue; units count completed lines, others add 0."""
    per_key = fact.groupBy("product_key").agg(
        F.sum(F.when(F.col("is_completed") == 1, F.col("quantity")).otherwise(0))
        .cast("bigint")
        .alias("units_sold"),
        round_money(F.sum("completed_revenue")).alias("revenue"),
    )
    return (
        per_key.join(dims.product, "product_key")
        .orderBy(F.desc("revenue"), "stock_code")
        .limit(n)
        .select("stock_code", "product_description", "units_sold", "revenue")
    )


def cancellation_rate(fact: DataFrame) -> DataFrame:
    counts = fact.agg(
        F.count_distinct(_invoice()).alias("total_invoices"),
        F.count_distinct(F.when(F.col("is_cancelled") == 1, _invoice())).alias(
            "cancelled_invoices"
        ),
    )
    return counts.select(
        "total_invoices",
        "cancelled_invoices",
        percent(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancellation_rate"),
    )


def top_customers(fact: DataFrame, dims: Dimensions, n: int = 10) -> DataFrame:
    """Customers by net revenue; the unknown customer is ranked like any other."""
    per_key = fact.groupBy("customer_key").agg(round_money(F.sum("net_revenue")).alias("net_revenue"))
    return (
        per_key.join(dims.customer, "customer_key")
        .orderBy(F.desc("net_revenue"), "customer_id")
        .limit(n)
        .select("customer_id", "net_revenue")
    )


def country_monthly_revenue(fact: DataFrame, dims: Dimensions) -> DataFrame:
    per_key = _month_lines(fact, dims).groupBy("country_key", "calendar_year", "calendar_month").agg(
        round_money(F.sum("completed_revenue")).alias("completed_revenue"),
        round_money(F.sum("net_revenue")).alias("net_revenue"),
        F.count_distinct(_invoice()).alias("invoices"),
    )
    return (
        per_key.join(dims.country, "country_key")
        .select(
            "country_name", "calendar_year", "calendar_month", "completed_revenue", "net_revenue", "invoices"
        )
        .orderBy("country_name", "calendar_year", "calendar_month")
    )


def customer_monthly_activity(fact: DataFrame, dims: Dimensions) -> DataFrame:
    completed = F.col("is_completed") == 1
    per_key = (
        _month_lines(fact.where(F.col("has_customer_id") == 1), dims)
        .groupBy("customer_key", "calendar_year", "calendar_month")
        .agg(
            F.count_distinct(F.when(completed, _invoice())).alias("completed_invoices"),
            F.coalesce(F.sum(F.when(completed, F.col("quantity"))), F.lit(0))
            .cast("bigint")
            .alias("units_sold"),
            round_money(F.sum("net_revenue")).alias("net_revenue"),
        )
    )
    return per_key.join(dims.customer, "customer_key").select(
        "customer_id", "calendar_year", "calendar_month", "completed_invoices", "units_sold", "net_revenue"
    )


def quality_flags_by_month(analytics: DataFrame) -> DataFrame:
    return analytics.groupBy("sales_year", "sales_month", "data_quality_flag").agg(
        F.count(F.lit(1)).alias("total_rows")
    )


def weekday_hour_sales(analytics: DataFrame) -> DataFrame:
    lines = analytics.where(
        (F.col("transaction_status") == "Completed") & F.col("invoice_date").isNotNull()
    )
    return lines.groupBy(
        "sales_day_name",
        "sales_hour",
        F.dayofweek("invoice_date").cast("tinyint").alias("day_of_week"),
    ).agg(
        F.count(F.lit(1)).alias("completed_lines"),
        round_money(F.sum("completed_revenue")).alias("completed_revenue"),
    )


def invoice_summary(analytics: DataFrame) -> DataFrame:
    """One row per invoice (folded number) with totals, time, customers and status."""
    status = F.col("transaction_status")
    return (
        analytics.where(F.col("invoice_no").isNotNull())
        .groupBy(_invoice().alias("_invoice"))
        .agg(
            F.min("invoice_no").alias("invoice_no"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("transaction_value").cast("decimal(38,4)").alias("transaction_value"),
            F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.count_distinct(fold(F.col("customer_id"))).alias("customer_count"),
            F.when(F.min(status) == F.max(status), F.min(status))
            .otherwise("Mixed")
            .alias("invoice_status"),
        )
        .drop("_invoice")
    )


def product_cancellation_rates(analytics: DataFrame) -> DataFrame:
    status, qty = F.col("transaction_status"), F.col("quantity")
    per_code = (
        analytics.where(F.col("stock_code").isNotNull())
        .groupBy(fold(F.col("stock_code")).alias("_code"))
        .agg(
            F.min("stock_code").alias("stock_code"),
            F.coalesce(F.sum(F.when(status == "Completed", qty)), F.lit(0))
            .cast("bigint")
            .alias("completed_units"),
            F.coalesce(F.sum(F.when(status == "Cancelled", F.abs(qty))), F.lit(0))
            .cast("bigint")
            .alias("cancelled_units"),
            F.sum("cancelled_value").cast("decimal(38,4)").alias("cancelled_value"),
        )
    )
    units = F.col("completed_units") + F.col("cancelled_units")
    share = F.when(units != 0, F.col("cancelled_units").cast("double") / units.cast("double"))
    return per_code.select(
        "stock_code",
        "completed_units",
        "cancelled_units",
        "cancelled_value",
        share.alias("cancellation_share"),
    )


def data_quality_by_country(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(fold(F.col("country")).alias("_country"), "data_quality_flag").agg(
        F.min("country").alias("country"), F.count(F.lit(1)).alias("total_rows")
    ).select("country", "data_quality_flag", "total_rows")
