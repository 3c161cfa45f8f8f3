"""Every job with reference SQL returns the same rows as DuckDB does.

Run over the smallest scale and over the ``odd`` tables, which carry NULLs,
blank and padded text, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tillroll.plans import jobs, jobs_sql as sql

CASES = {
    "build_cleaned_layer": (jobs.build_cleaned_layer, sql.CLEANED_LAYER_SQL, ("cleaned_at",)),
    "build_analytics_layer": (jobs.build_analytics_layer, sql.ANALYTICS_LAYER_SQL, ("created_at",)),
    "build_dim_date": (jobs.build_dim_date, sql.DIM_DATE_SQL, ()),
    "build_dim_product": (jobs.build_dim_product, sql.DIM_PRODUCT_SQL, ()),
    "build_dim_customer": (jobs.build_dim_customer, sql.DIM_CUSTOMER_SQL, ()),
    "build_dim_country": (jobs.build_dim_country, sql.DIM_COUNTRY_SQL, ()),
    "build_fact_sales": (jobs.build_fact_sales, sql.FACT_SALES_SQL, ("created_at",)),
    "duplicate_surplus": (jobs.duplicate_surplus, sql.DUPLICATE_SURPLUS_SQL, ()),
    "status_distribution": (jobs.status_distribution, sql.STATUS_DISTRIBUTION_SQL, ()),
    "status_counts": (jobs.status_counts, sql.STATUS_COUNTS_SQL, ()),
    "quality_flag_counts": (jobs.quality_flag_counts, sql.QUALITY_FLAG_COUNTS_SQL, ()),
    "missing_customer_count": (jobs.missing_customer_count, sql.MISSING_CUSTOMER_COUNT_SQL, ()),
    "residual_duplicates": (jobs.residual_duplicates, sql.RESIDUAL_DUPLICATES_SQL, ()),
    "layer_row_counts": (jobs.layer_row_counts, sql.LAYER_ROW_COUNTS_SQL, ()),
    "revenue_totals": (jobs.revenue_totals, sql.REVENUE_TOTALS_SQL, ()),
    "measure_check": (jobs.measure_check, sql.MEASURE_CHECK_SQL, ()),
    "description_conflicts": (jobs.description_conflicts, sql.DESCRIPTION_CONFLICTS_SQL, ()),
    "revenue_by_status": (jobs.revenue_by_status, sql.REVENUE_BY_STATUS_SQL, ()),
    "flag_totals": (jobs.flag_totals, sql.FLAG_TOTALS_SQL, ()),
    "customer_coverage": (jobs.customer_coverage, sql.CUSTOMER_COVERAGE_SQL, ()),
    "dimension_checks": (jobs.dimension_checks, sql.DIMENSION_CHECKS_SQL, ()),
    "unmatched_keys": (jobs.unmatched_keys, sql.UNMATCHED_KEYS_SQL, ()),
    "key_lookup": (jobs.key_lookup, sql.KEY_LOOKUP_SQL, ()),
    "fact_count_check": (jobs.fact_count_check, sql.FACT_COUNT_CHECK_SQL, ()),
    "revenue_reconciliation": (jobs.revenue_reconciliation, sql.REVENUE_RECONCILIATION_SQL, ()),
    "constraint_check": (jobs.constraint_check, sql.CONSTRAINT_CHECK_SQL, ()),
    "country_monthly_revenue": (jobs.country_monthly_revenue, sql.COUNTRY_MONTHLY_REVENUE_SQL, ()),
    "customer_monthly_activity": (jobs.customer_monthly_activity, sql.CUSTOMER_MONTHLY_ACTIVITY_SQL, ()),
    "quality_flags_by_month": (jobs.quality_flags_by_month, sql.QUALITY_FLAGS_BY_MONTH_SQL, ()),
    "weekday_hour_sales": (jobs.weekday_hour_sales, sql.WEEKDAY_HOUR_SALES_SQL, ()),
    "invoice_summary": (jobs.invoice_summary, sql.INVOICE_SUMMARY_SQL, ()),
    "product_cancellation_rates": (jobs.product_cancellation_rates, sql.PRODUCT_CANCELLATION_RATES_SQL, ()),
    "data_quality_by_country": (jobs.data_quality_by_country, sql.DATA_QUALITY_BY_COUNTRY_SQL, ()),
    "preview_lines": (jobs.preview_lines, sql.PREVIEW_LINES_SQL, ()),
    "table_shape": (jobs.table_shape, sql.TABLE_SHAPE_SQL, ()),
    "schema_profile": (jobs.schema_profile, sql.SCHEMA_PROFILE_SQL, ()),
    "missing_profile": (jobs.missing_profile, sql.MISSING_PROFILE_SQL, ()),
    "blank_profile": (jobs.blank_profile, sql.BLANK_PROFILE_SQL, ()),
    "duplicate_summary": (jobs.duplicate_summary, sql.DUPLICATE_SUMMARY_SQL, ()),
    "duplicate_rows": (jobs.duplicate_rows, sql.DUPLICATE_ROWS_SQL, ()),
    "numeric_anomalies": (jobs.numeric_anomalies, sql.NUMERIC_ANOMALIES_SQL, ()),
    "cancellation_profile": (jobs.cancellation_profile, sql.CANCELLATION_PROFILE_SQL, ()),
    "date_range": (jobs.date_range, sql.DATE_RANGE_SQL, ()),
    "cardinality_profile": (jobs.cardinality_profile, sql.CARDINALITY_PROFILE_SQL, ()),
    "audit_history": (jobs.audit_history, sql.AUDIT_HISTORY_SQL, ()),
    "standardize_raw_lines": (jobs.standardize_raw_lines, sql.STANDARDIZE_RAW_LINES_SQL, ()),
    "sales_kpis": (jobs.sales_kpis, sql.SALES_KPIS_SQL, ()),
    "monthly_revenue": (jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL, ()),
    "monthly_growth": (jobs.monthly_growth, sql.MONTHLY_GROWTH_SQL, ()),
    "country_performance": (jobs.country_performance, sql.COUNTRY_PERFORMANCE_SQL, ()),
    "top_products": (jobs.top_products, sql.TOP_PRODUCTS_SQL, ()),
    "product_revenue": (jobs.product_revenue, sql.PRODUCT_REVENUE_SQL, ()),
    "cancellation_rate": (jobs.cancellation_rate, sql.CANCELLATION_RATE_SQL, ()),
    "top_customers": (jobs.top_customers, sql.TOP_CUSTOMERS_SQL, ()),
    "adjustment_count": (jobs.adjustment_count, sql.ADJUSTMENT_COUNT_SQL, ()),
    "adjustment_rows": (jobs.adjustment_rows, sql.ADJUSTMENT_ROWS_SQL, ()),
    "adjustment_reasons": (jobs.adjustment_reasons, sql.ADJUSTMENT_REASONS_SQL, ()),
    "adjustment_customers": (jobs.adjustment_customers, sql.ADJUSTMENT_CUSTOMERS_SQL, ()),
    "customer_rfm": (jobs.customer_rfm, sql.CUSTOMER_RFM_SQL, ()),
    "rfm_segments": (jobs.rfm_segments, sql.RFM_SEGMENTS_SQL, ()),
    "customer_cohorts": (jobs.customer_cohorts, sql.CUSTOMER_COHORTS_SQL, ()),
    "product_pairs": (jobs.product_pairs, sql.PRODUCT_PAIRS_SQL, ()),
    "frequent_itemsets": (jobs.frequent_itemsets, sql.FREQUENT_ITEMSETS_SQL, ()),
    "profile_raw_lines": (jobs.profile_raw_lines, sql.PROFILE_RAW_LINES_SQL, ()),
    "line_surrogate_keys": (jobs.line_surrogate_keys, sql.LINE_SURROGATE_KEYS_SQL, ()),
    "cancellation_matches": (jobs.cancellation_matches, sql.CANCELLATION_MATCHES_SQL, ()),
    "invoice_reversals": (jobs.invoice_reversals, sql.INVOICE_REVERSALS_SQL, ()),
    "credit_note_delays": (jobs.credit_note_delays, sql.CREDIT_NOTE_DELAYS_SQL, ()),
    "product_description_history": (jobs.product_description_history, sql.PRODUCT_DESCRIPTION_HISTORY_SQL, ()),
    "revenue_restatements": (jobs.revenue_restatements, sql.REVENUE_RESTATEMENTS_SQL, ()),
    "revenue_change_drivers": (jobs.revenue_change_drivers, sql.REVENUE_CHANGE_DRIVERS_SQL, ()),
    "unusual_quantities": (jobs.unusual_quantities, sql.UNUSUAL_QUANTITIES_SQL, ()),
    "incremental_star_load": (jobs.incremental_star_load, sql.STAR_LOAD_SQL, ("created_at",)),
    "publish_sales_reports": (jobs.publish_sales_reports, sql.SALES_REPORTS_SQL, ()),
    "repair_invoice_gaps": (jobs.repair_invoice_gaps, sql.REPAIR_INVOICE_GAPS_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_folder, name):
    job, query, ignore = CASES[name]
    assert_same(job(spark, small_folder), small_folder, query, ignore)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_folder, name):
    job, query, ignore = CASES[name]
    assert_same(job(spark, odd_folder), odd_folder, query, ignore)
