"""Runnable jobs: each takes a session and the folder holding the warehouse's
input tables, and returns the job's result as a DataFrame.

Jobs build only the layers they read.  A job over the cleaned or analytics layer
stores which lines may have copies and is a lazy plan otherwise; one over the star
schema stores analytics once, builds the dimensions that it needs from it, and joins
only those to the fact lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    adjustments,
    approx,
    baskets,
    cancellations,
    checks,
    cleaning,
    customers,
    history,
    movements,
    profiling,
    recommendations,
    reports,
    star,
)
from tillroll.plans import builds
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.tables import read_audit_entries, read_invoice_lines, read_table, staging_lines


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# Layers -------------------------------------------------------------------


def build_cleaned_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write, check, report on and log the cleaned layer."""
    return builds.build_cleaned(builds.LayerStore(spark, folder), _warehouse(spark, folder).staging)


def build_analytics_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write, check and log the analytics layer."""
    return builds.build_analytics(builds.LayerStore(spark, folder), _warehouse(spark, folder).cleaned)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return builds.build_dimension(builds.LayerStore(spark, folder), "dim_date", _warehouse(spark, folder).analytics)


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product dimension and report codes with several descriptions."""
    return builds.build_dimension(builds.LayerStore(spark, folder), "dim_product", _warehouse(spark, folder).stored)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension and compare its size with the known ids."""
    return builds.build_dimension(builds.LayerStore(spark, folder), "dim_customer", _warehouse(spark, folder).stored)


def build_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country dimension and compare its size with the known countries."""
    return builds.build_dimension(builds.LayerStore(spark, folder), "dim_country", _warehouse(spark, folder).stored)


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write dimensions and fact, reconcile them with the analytics layer, and log the step."""
    return builds.build_fact(builds.LayerStore(spark, folder), _warehouse(spark, folder).stored)


# Cleaning checks ------------------------------------------------------------


def duplicate_surplus(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_surplus(_warehouse(spark, folder).staging)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return checks.status_distribution(_warehouse(spark, folder).cleaned)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.status_counts(_warehouse(spark, folder).cleaned)


def quality_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.quality_flag_counts(_warehouse(spark, folder).cleaned)


def missing_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return checks.missing_customer_count(_warehouse(spark, folder).cleaned)


def residual_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.residual_duplicates(_warehouse(spark, folder).cleaned)


def data_quality_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.data_quality_by_country(_warehouse(spark, folder).cleaned)


# Analytics checks -------------------------------------------------------------


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return checks.layer_row_counts(w.cleaned, w.analytics)


def revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    return checks.revenue_totals(_warehouse(spark, folder).analytics)


def measure_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.measure_check(_warehouse(spark, folder).analytics)


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return checks.revenue_by_status(_warehouse(spark, folder).analytics)


def flag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return checks.flag_totals(_warehouse(spark, folder).analytics)


def customer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return checks.customer_coverage(_warehouse(spark, folder).analytics)


def description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return star.description_conflicts(_warehouse(spark, folder).analytics)


def quality_flags_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_flags_by_month(_warehouse(spark, folder).analytics)


def weekday_hour_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_sales(_warehouse(spark, folder).analytics)


def invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_summary(_warehouse(spark, folder).analytics)


def product_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_cancellation_rates(_warehouse(spark, folder).analytics)


# Star schema checks -----------------------------------------------------------


def dimension_checks(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return checks.dimension_checks(w.stored, w.dims)


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return checks.unmatched_keys(w.stored, w.dims)


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return star.key_lookup(w.stored, w.dims)


def fact_count_check(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return checks.fact_count_check(w.stored, w.fact)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return checks.revenue_reconciliation(w.stored, w.fact)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return checks.constraint_check(w.cleaned, w.dims, w.fact)


# Business reports ---------------------------------------------------------------


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_kpis(_warehouse(spark, folder).fact_with("customer_key"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.monthly_revenue(w.fact_with(), w.dims)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.monthly_growth(w.fact_with(), w.dims)


def country_performance(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.country_performance(w.fact_with("country_key", "customer_key"), w.dims)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.top_products(w.fact_with("product_key"), w.dims)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.product_revenue(w.fact_with("product_key"), w.dims)


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Needs no dimension and one pass over the lines, so nothing is stored for it."""
    lines = _warehouse(spark, folder).analytics.where("invoice_date IS NOT NULL")
    return reports.cancellation_rate(lines)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.top_customers(w.fact_with("customer_key"), w.dims)


def country_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.country_monthly_revenue(w.fact_with("country_key"), w.dims)


def customer_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.customer_monthly_activity(w.fact_with("customer_key"), w.dims)


# Adjustment investigation ---------------------------------------------------------


def adjustment_count(spark: SparkSession, folder: str) -> DataFrame:
    return adjustments.adjustment_count(_warehouse(spark, folder).cleaned)


def adjustment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return adjustments.adjustment_rows(_warehouse(spark, folder).cleaned)


def adjustment_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return adjustments.adjustment_reasons(_warehouse(spark, folder).cleaned)


def adjustment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return adjustments.adjustment_customers(_warehouse(spark, folder).cleaned)


# Profiling ----------------------------------------------------------------------


def preview_lines(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.schemas import BUSINESS_COLUMNS

    return profiling.preview(
        read_invoice_lines(spark, folder), 10, "line_id", ["line_id", *BUSINESS_COLUMNS]
    )


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_shape(read_invoice_lines(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_profile(read_invoice_lines(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_profile(read_invoice_lines(spark, folder))


def blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.blank_profile(staging_lines(read_invoice_lines(spark, folder)))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_summary(read_invoice_lines(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rows(read_invoice_lines(spark, folder))


def numeric_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_anomalies(read_invoice_lines(spark, folder))


def cancellation_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cancellation_profile(read_invoice_lines(spark, folder))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_range(read_invoice_lines(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cardinality_profile(read_invoice_lines(spark, folder))


def standardize_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.standardize_columns(read_invoice_lines(spark, folder))


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.plans.audit import audit_history as history

    return history(read_audit_entries(spark, folder))


# Customers, baskets, cancellations ------------------------------------------------


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return customers.customer_rfm(w.fact_with("customer_key"), w.dims)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return customers.rfm_segments(w.fact_with("customer_key"), w.dims)


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return customers.customer_clusters(w.fact_with("customer_key"), w.dims)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return customers.customer_cohorts(w.fact_with("customer_key"), w.dims)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every identified customer, learnt from purchases before December 2023."""
    w = _warehouse(spark, folder)
    fact = w.fact_with("customer_key", "product_key")
    return recommendations.product_recommendations(fact, w.dims, dt.datetime(2023, 12, 1))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return baskets.product_pairs(w.fact_with("product_key"), w.dims)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(_warehouse(spark, folder).fact_with("product_key"))


def cancellation_matches(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellation_matches(_warehouse(spark, folder).stored)


# Changes over time ------------------------------------------------------------------


def invoice_reversals(spark: SparkSession, folder: str) -> DataFrame:
    return history.invoice_reversals(_warehouse(spark, folder).analytics, read_table(spark, folder, "credit_notes"))


def credit_note_delays(spark: SparkSession, folder: str) -> DataFrame:
    return history.credit_note_delays(_warehouse(spark, folder).analytics, read_table(spark, folder, "credit_notes"))


def product_description_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_description_history(_warehouse(spark, folder).analytics)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.revenue_restatements(_warehouse(spark, folder).staging)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return movements.revenue_change_drivers(_warehouse(spark, folder).analytics)


def unusual_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return movements.unusual_quantities(_warehouse(spark, folder).analytics)


def repair_invoice_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired layer as a table of its own and report what was filled."""
    return builds.build_repaired(builds.LayerStore(spark, folder), _warehouse(spark, folder).cleaned)


# Approximate counts -------------------------------------------------------------------


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cardinality_profile(_warehouse(spark, folder).cleaned)


def approx_country_customers(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return approx.approx_country_customers(w.fact_with("country_key", "customer_key"), w.dims)


def distinct_counts_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary per month and metric, and answer every span of months from them."""
    sketches = approx.monthly_sketches(_warehouse(spark, folder).analytics)
    return approx.distinct_counts_by_span(builds.LayerStore(spark, folder).save("monthly_sketches", sketches))


def publish_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema once, publish the six standing reports from it, and list their figures."""
    from tillroll.plans.publishing import SalesReports

    sales = SalesReports(spark, builds.folder_root(spark, "sales-reports", folder))
    sales.store_star(_warehouse(spark, folder))
    sales.publish()
    return sales.figures()


# Warehouse runs ------------------------------------------------------------------------


def run_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh that continues the given stage-run log.

    A run that was stopped is taken up where it stopped; after a finished one, the
    next call starts anew in a folder of its own.
    """
    from tillroll.plans.refresh import WarehouseRefresh
    from tillroll.sources.storage import append_rows, read_if_exists

    root = builds.folder_root(spark, "refresh", folder)
    finished = read_if_exists(spark, f"{root}/finished", "run int")
    number = finished.count() if finished is not None else 0
    refresh = WarehouseRefresh(
        spark, _warehouse(spark, folder).staging, f"{root}/run-{number}", earlier_log=read_audit_entries(spark, folder)
    )
    rows = refresh.run()
    append_rows(spark, f"{root}/finished", [(number,)], "run int")
    return rows


def incremental_cleaned_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned layer built by daily merges from 2023-10-01 onward.

    The backlog of load days is caught up a month of days per pass, each day
    logged on its own.
    """
    from tillroll.plans.incremental import incremental_cleaned_merge as merge
    from tillroll.runtime import scratch_path

    return merge(
        spark, _warehouse(spark, folder).staging, scratch_path(spark, "daily-merge"), days_per_pass=31
    )


def incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after loading lines up to 2023-09-30 at once and later ones by load day.

    The backlog of load days is caught up a month of days per pass, each day a batch
    with keys and an audit row of its own.
    """
    from tillroll.plans.star_load import load_star
    from tillroll.runtime import scratch_path

    return load_star(
        spark, _warehouse(spark, folder).staging, scratch_path(spark, "star"), batches_per_pass=31
    ).fact_sales()


def profile_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report, after exporting the raw lines and checking the export."""
    from tillroll.plans.profile_export import profile_and_export
    from tillroll.runtime import scratch_path

    return profile_and_export(spark, read_invoice_lines(spark, folder), scratch_path(spark, "profile"))


def line_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 1..n for every staged line, by invoice time (NULL first), then load id."""
    from pyspark.sql import functions as F

    from tillroll.operators.keys import dense_keys

    lines = read_invoice_lines(spark, folder).select("line_id", "invoice_date")
    keyed = dense_keys(lines, [F.asc_nulls_first("invoice_date"), F.asc("line_id")], "line_key")
    return keyed.select("line_id", "line_key")
