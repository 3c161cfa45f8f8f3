"""The warehouse over a hand-made staging table with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests import fixture
from tillroll.operators import adjustments, checks, reports
from tillroll.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(fixture.staging(spark))


def test_status_and_flags(warehouse):
    got = {r["cleaned_id"]: (r["transaction_status"], r["data_quality_flag"]) for r in warehouse.cleaned.collect()}
    assert got == fixture.EXPECTED


def test_row_counts_and_fact_check(warehouse):
    assert warehouse.staging.count() == 15
    assert warehouse.cleaned.count() == 12
    assert warehouse.fact.count() == 11
    verdict = checks.fact_count_check(warehouse.analytics, warehouse.fact).first()[0]
    assert verdict == "FAIL"


def test_iso_week_and_weekend(warehouse):
    row = warehouse.analytics.where("analytics_id = 1").first()
    assert row["sales_week"] == 53 and row["sales_year"] == 2021
    assert row["sales_day_name"] == "Saturday" and row["is_weekend"] == 1
    assert row["sales_month_name"] == "January"


def test_dimension_sizes(warehouse):
    dims = warehouse.dims
    assert dims.date.count() == 10
    assert dims.product.count() == 5
    assert dims.customer.count() == 4
    assert dims.country.count() == 3


def test_product_descriptions(warehouse):
    got = {r["stock_code"]: r["product_description"] for r in warehouse.dims.product.collect()}
    assert got == {
        "UNKNOWN": "Unknown Product",
        "10A": "MUG",
        "20": "Description Unavailable",
        "30": "URN",
        "40": "TRAY",
    }


def test_fact_totals(warehouse):
    row = checks.revenue_reconciliation(warehouse.analytics, warehouse.fact).where(
        "source_table = 'Fact Sales'"
    ).first()
    assert row["completed_revenue"] == Decimal("56.01")
    assert row["cancelled_value"] == Decimal("9.00")
    assert row["adjustment_value"] == Decimal("8.00")
    assert row["net_revenue"] == Decimal("55.01")


def test_kpis(warehouse):
    row = reports.sales_kpis(warehouse.fact).first()
    assert (row["completed_invoices"], row["units_sold"], row["identified_customers"]) == (4, 21, 3)
    rate = reports.cancellation_rate(warehouse.fact).first()
    assert (rate["total_invoices"], rate["cancelled_invoices"]) == (10, 2)
    assert rate["cancellation_rate"] == 20.0


def test_monthly_growth(warehouse):
    rows = reports.monthly_growth(warehouse.fact, warehouse.dims).collect()
    got = [(r["calendar_month"], r["total_net_revenue"], r["growth_percentage"]) for r in rows]
    assert got == [
        (1, Decimal("11.01"), None),
        (2, Decimal("4.00"), -63.65),
        (4, Decimal("40.00"), 900.0),
    ]


def test_top_customers_rank_unknown(warehouse):
    rows = reports.top_customers(warehouse.fact, warehouse.dims).collect()
    assert [(r["customer_id"], r["net_revenue"]) for r in rows] == [
        ("9", Decimal("40.00")),
        ("7", Decimal("10.00")),
        ("8", Decimal("4.00")),
        ("UNKNOWN", Decimal("1.01")),
    ]


def test_adjustment_count_skips_null_invoice(warehouse):
    assert adjustments.adjustment_count(warehouse.cleaned).first()[0] == 1


def test_lookup_with_product_fallback(warehouse):
    from tillroll.operators.star import lookup_keys

    plain = {r["analytics_id"]: r["product_key"] for r in lookup_keys(warehouse.analytics, warehouse.dims).collect()}
    fallback = {
        r["analytics_id"]: r["product_key"]
        for r in lookup_keys(warehouse.analytics, warehouse.dims, product_fallback=True).collect()
    }
    assert plain[10] is None and fallback[10] == 1
    assert {k: v for k, v in plain.items() if k != 10} == {k: v for k, v in fallback.items() if k != 10}


def test_case_sensitive_cleaning_keeps_case_variants(spark):
    from tillroll.operators.cleaning import cleaned_layer

    kept = {r["cleaned_id"] for r in cleaned_layer(fixture.staging(spark), case_sensitive=True).collect()}
    assert kept == set(fixture.EXPECTED) | {3}
