"""Validation and reconciliation of the layers.

Each check is one small aggregate (most are a single partial-aggregated
pass); none collects line-level data.  Validators that should come out empty
or zero on a correct build (residual copies, wrong measures, lookup misses,
fact count, constraints) also report the offending rows or counts on a
faulty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_value, percent, round_money
from tillroll.functions.text import fold
from tillroll.operators.star import Dimensions, lookup_keys
from tillroll.runtime import materialize
from tillroll.schemas import MEASURES


def status_counts(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.groupBy("transaction_status")
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .orderBy(F.desc("total_rows"), "transaction_status")
    )


def status_distribution(cleaned: DataFrame) -> DataFrame:
    """Rows and percentage share per status; the grand total is a window over
    the (at most four) grouped rows, never over lines."""
    counts = cleaned.groupBy("transaction_status").agg(F.count(F.lit(1)).alias("total_rows"))
    total = F.sum("total_rows").over(Window.partitionBy())
    return counts.select(
        "transaction_status", "total_rows", percent(F.col("total_rows"), total).alias("percentage")
    ).orderBy(F.desc("total_rows"), "transaction_status")


def quality_flag_counts(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.groupBy("data_quality_flag")
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .orderBy(F.desc("total_rows"), "data_quality_flag")
    )


def missing_customer_count(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(F.count_if(F.col("customer_id").isNull()).alias("missing_customer_ids"))


def layer_row_counts(cleaned: DataFrame, analytics: DataFrame) -> DataFrame:
    a = cleaned.agg(F.count(F.lit(1)).alias("cleaned_rows"))
    b = analytics.agg(F.count(F.lit(1)).alias("analytics_rows"))
    return a.crossJoin(b)


def revenue_totals(analytics: DataFrame) -> DataFrame:
    names = {
        "completed_revenue": "total_completed_revenue",
        "cancelled_value": "total_cancelled_value",
        "adjustment_value": "total_adjustment_value",
        "net_revenue": "total_net_revenue",
    }
    return analytics.agg(*[round_money(F.sum(c)).alias(alias) for c, alias in names.items()])


def measure_check(analytics: DataFrame) -> DataFrame:
    """Lines whose stored value differs from quantity * unit_price (NULLs not counted)."""
    recomputed = line_value("quantity", "unit_price")
    stored = F.col("transaction_value")
    return analytics.agg(F.count_if(stored != recomputed).alias("incorrect_rows"))


def revenue_by_status(analytics: DataFrame) -> DataFrame:
    return (
        analytics.groupBy("transaction_status")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[round_money(F.sum(c)).alias(c) for c in MEASURES],
        )
        .orderBy(F.desc("total_rows"), "transaction_status")
    )


def flag_totals(analytics: DataFrame) -> DataFrame:
    return analytics.agg(
        F.sum("is_completed").cast("bigint").alias("completed_rows"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_rows"),
        F.sum("is_adjustment").cast("bigint").alias("adjustment_rows"),
        F.sum("is_review").cast("bigint").alias("review_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def customer_coverage(analytics: DataFrame) -> DataFrame:
    return (
        analytics.groupBy("has_customer_id")
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .orderBy(F.desc("has_customer_id"))
    )


def _distinct_folded(df: DataFrame, column: str) -> Column:
    return F.count_distinct(fold(F.col(column)))


def dimension_checks(analytics: DataFrame, dims: Dimensions) -> DataFrame:
    product = dims.product.agg(
        F.lit("dim_product").alias("dimension"),
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct("stock_code").alias("distinct_values"),
    )
    source = analytics.agg(
        _distinct_folded(analytics, "customer_id").alias("_customers"),
        _distinct_folded(analytics, "country").alias("_countries"),
    )
    customer = dims.customer.agg(F.count(F.lit(1)).alias("dim_rows")).crossJoin(source).select(
        F.lit("dim_customer").alias("dimension"), "dim_rows", F.col("_customers").alias("distinct_values")
    )
    country = dims.country.agg(F.count(F.lit(1)).alias("dim_rows")).crossJoin(source).select(
        F.lit("dim_country").alias("dimension"), "dim_rows", F.col("_countries").alias("distinct_values")
    )
    return product.unionByName(customer).unionByName(country)


def unmatched_keys(analytics: DataFrame, dims: Dimensions) -> DataFrame:
    looked = lookup_keys(analytics, dims)
    return looked.agg(
        F.count_if(F.col("date_key").isNull()).alias("missing_date_keys"),
        F.count_if(F.col("product_key").isNull()).alias("missing_product_keys"),
        F.count_if(F.col("customer_key").isNull()).alias("missing_customer_keys"),
        F.count_if(F.col("country_key").isNull()).alias("missing_country_keys"),
    )


def fact_count_check(analytics: DataFrame, fact: DataFrame) -> DataFrame:
    counts = layer_counts(analytics, fact)
    return counts.select(
        F.when(F.col("_a") == F.col("_f"), "PASS").otherwise("FAIL").alias("fact_row_count_check")
    )


def layer_counts(analytics: DataFrame, fact: DataFrame) -> DataFrame:
    a = analytics.agg(F.count(F.lit(1)).alias("_a"))
    f = fact.agg(F.count(F.lit(1)).alias("_f"))
    return a.crossJoin(f)


def measure_totals(df: DataFrame, label: str) -> DataFrame:
    return df.agg(
        F.lit(label).alias("source_table"), *[round_money(F.sum(c)).alias(c) for c in MEASURES]
    )


def revenue_reconciliation(analytics: DataFrame, fact: DataFrame) -> DataFrame:
    return measure_totals(analytics, "Analytics Layer").unionByName(
        measure_totals(fact, "Fact Sales")
    )


# Maximum text lengths of the cleaned layer's columns.
TEXT_LIMITS = (
    ("invoice_no", 20),
    ("stock_code", 30),
    ("product_description", 255),
    ("customer_id", 20),
    ("country", 100),
)


def _key_rules(table: str, df: DataFrame, key: str, name: str | None) -> DataFrame:
    aggs = [
        F.count_if(F.col(key).isNull()).alias("key_not_null"),
        (F.count(F.lit(1)) - F.count_distinct(key)).alias("key_unique"),
    ]
    rules = ["key_not_null", "key_unique"]
    if name:
        aggs.append((F.count(F.lit(1)) - F.count_distinct(fold(F.col(name)))).alias("name_unique"))
        rules.append("name_unique")
    return _as_rule_rows(df.agg(*aggs), table, rules)


def _as_rule_rows(wide: DataFrame, table: str, rules: Sequence[str]) -> DataFrame:
    return wide.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule_name"), F.col(r).cast("bigint").alias("violations"))
                    for r in rules
                ]
            )
        ).alias("_r"),
    ).select("table_name", "_r.rule_name", "_r.violations")


def constraint_check(cleaned: DataFrame, dims: Dimensions, fact: DataFrame) -> DataFrame:
    """Key, uniqueness, reference and length rules, one row per (table, rule)."""
    parts = [
        _key_rules("dim_date", dims.date, "date_key", None),
        _key_rules("dim_product", dims.product, "product_key", "stock_code"),
        _key_rules("dim_customer", dims.customer, "customer_key", "customer_id"),
        _key_rules("dim_country", dims.country, "country_key", "country_name"),
        _key_rules("fact_sales", fact, "sales_key", None),
    ]
    dim_of = {
        "date_key": dims.date,
        "product_key": dims.product,
        "customer_key": dims.customer,
        "country_key": dims.country,
    }
    # one pass over the fact gives its lines per key of every dimension
    key = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("key")) for c in dim_of]))
    used = materialize(fact.select(key.alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("_lines")).select("_k.*", "_lines"))
    refs = [
        used.where(F.col("name") == name)
        .join(dim.select(F.col(name).alias("key")), "key", "left_anti")
        .agg(F.coalesce(F.sum("_lines"), F.lit(0)).alias("violations"))
        .select(F.lit("fact_sales").alias("table_name"), F.lit(f"{name}_exists").alias("rule_name"), "violations")
        for name, dim in dim_of.items()
    ]
    lengths = _as_rule_rows(
        cleaned.agg(
            *[
                F.count_if(F.length(c) > limit).alias(f"{c}_max_{limit}")
                for c, limit in TEXT_LIMITS
            ]
        ),
        "cleaned",
        [f"{c}_max_{limit}" for c, limit in TEXT_LIMITS],
    )
    out = parts[0]
    for p in parts[1:] + refs + [lengths]:
        out = out.unionByName(p)
    return out

