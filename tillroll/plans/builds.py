"""Building single layers: write the table, check it, report on it and log the step.

Each input folder has its own place under the session's shared folder.  A build
replaces the table there by a new version, stores its reports beside it and
appends a row to the audit log; a failed check raises before anything is logged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import checks, cleaning, history, star
from tillroll.operators.enrichment import analytics_layer
from tillroll.plans.audit import append_audit, max_audit_id
from tillroll.runtime import shared_root
from tillroll.schemas import STAGE_ANALYTICS, STAGE_CLEANED, STAGE_FACT
from tillroll.sources.storage import VersionedTable

DIMENSIONS = {
    "dim_date": star.dim_date,
    "dim_product": star.dim_product,
    "dim_customer": star.dim_customer,
    "dim_country": star.dim_country,
}


def folder_root(spark: SparkSession, purpose: str, folder: str) -> str:
    """Where results for an input folder live; the same for every run over it."""
    return f"{shared_root(spark)}/tillroll-{purpose}/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def laid_out(rows: DataFrame, layout: Sequence[Column | str]) -> DataFrame:
    """Rows ordered by ``layout`` across and within partitions."""
    return rows.repartitionByRange(*layout).sortWithinPartitions(*layout)


class LayerStore:
    """The stored layers, reports and audit log of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = folder_root(spark, "layers", folder)
        self.log_path = f"{self.root}/audit_log"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def save(self, name: str, rows: DataFrame, layout: Sequence[Column | str] = ()) -> DataFrame:
        """Replace a table, ordered by ``layout`` across and within its files.

        Ranges cover all layout columns, so that a busy day spans several tasks.
        """
        self.table(name).write(laid_out(rows, layout) if layout else rows)
        return self.table(name).current()

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a report; reports have few rows and take one file."""
        return self.save(f"reports/{name}", rows.coalesce(1))

    def log(self, step: str, source_rows: int, output_rows: int) -> None:
        append_audit(self.spark, self.log_path, max_audit_id(self.spark, self.log_path) + 1, step, source_rows, output_rows)


def _expect(holds: bool, what: str) -> None:
    if not holds:
        raise ValueError(what)


def build_cleaned(store: LayerStore, staging: DataFrame) -> DataFrame:
    day = F.to_date("invoice_date")
    rows = store.save("cleaned", cleaning.cleaned_layer(staging), [day, "transaction_status", "stock_code"])
    store.report("cleaned_statuses", checks.status_counts(rows))
    store.report("cleaned_quality_flags", checks.quality_flag_counts(rows))
    _expect(cleaning.residual_duplicates(rows).isEmpty(), "copies remain in the cleaned layer")
    store.log(STAGE_CLEANED, staging.count(), rows.count())
    return rows


def build_analytics(store: LayerStore, cleaned: DataFrame) -> DataFrame:
    # measures and calendar fields are added after the shuffle, which would carry them otherwise
    layout = [F.to_date("invoice_date"), "transaction_status", "stock_code", "customer_id", "country"]
    rows = store.save("analytics", analytics_layer(laid_out(cleaned, layout)))
    before, after = cleaned.count(), rows.count()
    _expect(before == after, f"{before} cleaned lines became {after} analytics lines")
    _expect(checks.measure_check(rows).first()[0] == 0, "a stored value differs from quantity times price")
    store.log(STAGE_ANALYTICS, before, after)
    return rows


def build_dimension(store: LayerStore, name: str, analytics: DataFrame) -> DataFrame:
    rows = store.save(name, DIMENSIONS[name](analytics))
    if name == "dim_product":
        store.report("description_conflicts", star.description_conflicts(analytics))
    elif name != "dim_date":
        column = {"dim_customer": "customer_id", "dim_country": "country"}[name]
        known = analytics.agg(F.count_distinct(F.upper(column)).alias("distinct_values"))
        size = rows.agg(F.count(F.lit(1)).alias("dim_rows")).crossJoin(known)
        store.report(f"{name}_size", size.withColumn("expected_rows", F.col("distinct_values") + 1))
    return rows


def build_fact(store: LayerStore, analytics: DataFrame) -> DataFrame:
    built = {name.removeprefix("dim_"): build_dimension(store, name, analytics) for name in DIMENSIONS}
    dims = star.Dimensions(**built)
    store.report("unmatched_keys", checks.unmatched_keys(analytics, dims))
    layout = ["date_key", "product_key", "customer_key", "country_key"]
    rows = store.save("fact_sales", star.fact_sales(analytics, dims), layout)
    store.report("fact_count_check", checks.fact_count_check(analytics, rows))
    store.report("revenue_reconciliation", checks.revenue_reconciliation(analytics, rows))
    store.log(STAGE_FACT, analytics.count(), rows.count())
    return rows


def build_repaired(store: LayerStore, cleaned: DataFrame) -> DataFrame:
    rows = store.save("repaired", history.repair_invoice_gaps(cleaned), [F.to_date("invoice_date"), "transaction_status", "stock_code"])
    missing = lambda lines: [F.count_if(F.col(c).isNull()).alias(c) for c in history.REPAIRED]
    before, after = cleaned.agg(*missing(cleaned)).first(), rows.agg(*missing(rows)).first()
    filled = [(c, before[c] - after[c], after[c]) for c in history.REPAIRED]
    store.report("repaired_columns", store.spark.createDataFrame(filled, "column string, filled bigint, still_missing bigint"))
    return rows
