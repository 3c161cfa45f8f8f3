"""Enrichment: the cleaned layer to the analytics layer.

One projection, no shuffle: revenue measures, calendar fields and status
indicators are added to every cleaned line, one row out per row in.

Measures, with v = quantity * unit_price as decimal(18,4):

    status       transaction  completed  cancelled  adjustment  net
    Completed    v            v          0          0           v
    Cancelled    v            0          abs(v)     0           v
    Adjustment   v            0          0          abs(v)      0
    Review       v            0          0          0           0

Adjustments are left out of net revenue on purpose, and a cancelled line with
a positive value adds to net revenue, so net is never "completed minus
cancelled".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_columns
from tillroll.functions.money import MONEY_TYPE, line_value
from tillroll.schemas import ANALYTICS_COLUMNS, CLEANED_BUSINESS_COLUMNS


def _zero() -> Column:
    return F.lit(0).cast(MONEY_TYPE)


def revenue_measures(cleaned: DataFrame) -> dict[str, Column]:
    """The measures of each line, from its ``transaction_value`` if ``cleaned`` has one."""
    v = F.col("transaction_value") if "transaction_value" in cleaned.columns else line_value("quantity", "unit_price")
    status = F.col("transaction_status")
    return {
        "transaction_value": v,
        "completed_revenue": F.when(status == "Completed", v).otherwise(_zero()),
        "cancelled_value": F.when(status == "Cancelled", F.abs(v)).otherwise(_zero()),
        "adjustment_value": F.when(status == "Adjustment", F.abs(v)).otherwise(_zero()),
        "net_revenue": F.when(status.isin("Completed", "Cancelled"), v).otherwise(_zero()),
    }


def indicator_flags() -> dict[str, Column]:
    status = F.col("transaction_status")

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0).cast("tinyint")

    return {
        "is_completed": flag(status == "Completed"),
        "is_cancelled": flag(status == "Cancelled"),
        "is_adjustment": flag(status == "Adjustment"),
        "is_review": flag(status == "Review"),
        "has_customer_id": flag(F.col("customer_id").isNotNull()),
    }


def analytics_layer(cleaned: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned layer -> analytics layer; ids carried over as lineage.

    ``extra`` columns are carried through after the layer's own.
    """
    # a column of its own is multiplied once for all measures
    cleaned = cleaned.withColumn("transaction_value", line_value("quantity", "unit_price"))
    columns: dict[str, Column] = {
        "analytics_id": F.col("cleaned_id"),
        "source_cleaned_id": F.col("cleaned_id"),
        "source_staging_id": F.col("source_staging_id"),
        **{c: F.col(c) for c in CLEANED_BUSINESS_COLUMNS},
        "transaction_status": F.col("transaction_status"),
        "data_quality_flag": F.col("data_quality_flag"),
        **revenue_measures(cleaned),
        **calendar_columns("invoice_date"),
        **indicator_flags(),
        "created_at": F.current_timestamp(),
    }
    return cleaned.select(*[columns[c].alias(c) for c in ANALYTICS_COLUMNS], *extra)
