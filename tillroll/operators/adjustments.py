"""The investigation behind the 'Adjustment' label.

All four operators select cleaned lines with a negative quantity whose
invoice number is present and does not start with C or c.  A NULL invoice
number fails that predicate even though cleaning labels such a line
'Adjustment', so this is deliberately not a status filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold, starts_with_c


def negative_non_cancelled() -> Column:
    invoice = F.col("invoice_no")
    return (F.col("quantity") < 0) & invoice.isNotNull() & ~starts_with_c(invoice)


def adjustment_count(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(F.count_if(negative_non_cancelled()).alias("negative_non_cancelled"))


def adjustment_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(negative_non_cancelled()).select(
        "cleaned_id",
        "invoice_no",
        "stock_code",
        "product_description",
        "quantity",
        "unit_price",
        "customer_id",
        "country",
    )


def adjustment_reasons(cleaned: DataFrame, n: int = 50) -> DataFrame:
    """Most common descriptions (folded, NULL a group), top ``n``."""
    return (
        cleaned.where(negative_non_cancelled())
        .groupBy(fold(F.col("product_description")).alias("_desc"))
        .agg(
            F.min("product_description").alias("product_description"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .orderBy(F.desc("row_count"), F.asc_nulls_first("_desc"))
        .limit(n)
        .select("product_description", "row_count")
    )


def adjustment_customers(cleaned: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("customer_id").isNull(), "Missing Customer")
        .otherwise("Identified Customer")
        .alias("customer_status")
    )
    return (
        cleaned.where(negative_non_cancelled())
        .groupBy(status)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
