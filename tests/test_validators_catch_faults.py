"""Validators that are empty or zero on a correct build report seeded faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import fixture
from tillroll.operators import checks, cleaning
from tillroll.operators.star import Dimensions
from tillroll.plans.warehouse import Warehouse


def _warehouse(spark):
    return Warehouse(fixture.staging(spark))


def test_residual_duplicates_finds_a_surviving_copy(spark):
    w = _warehouse(spark)
    assert cleaning.residual_duplicates(w.cleaned).count() == 0
    copy = w.cleaned.where("cleaned_id = 1").withColumn("cleaned_id", F.lit(99).cast("bigint"))
    broken = w.cleaned.unionByName(copy.withColumn("invoice_no", F.lower("invoice_no")))
    rows = cleaning.residual_duplicates(broken).collect()
    assert len(rows) == 1 and rows[0]["row_count"] == 2


def test_measure_check_counts_a_wrong_value(spark):
    w = _warehouse(spark)
    assert checks.measure_check(w.analytics).first()[0] == 0
    broken = w.analytics.withColumn(
        "transaction_value",
        F.when(F.col("analytics_id") == 1, F.lit(1).cast("decimal(18,4)")).otherwise(
            F.col("transaction_value")
        ),
    )
    assert checks.measure_check(broken).first()[0] == 1


def test_unmatched_keys_and_constraints_catch_missing_members(spark):
    w = _warehouse(spark)
    clean = checks.unmatched_keys(w.analytics, w.dims).first()
    assert tuple(clean) == (1, 1, 0, 0)  # the undated line and the line without a code
    dims = Dimensions(
        date=w.dims.date,
        product=w.dims.product,
        customer=w.dims.customer.where("customer_id <> '9'"),
        country=w.dims.country,
    )
    assert checks.unmatched_keys(w.analytics, dims).first()["missing_customer_keys"] == 6
    bad_fact = w.fact.withColumn(
        "country_key", F.when(F.col("sales_key") == 1, F.lit(99)).otherwise(F.col("country_key"))
    )
    dup_dim = w.dims.product.unionByName(w.dims.product.where("product_key = 2"))
    broken = Dimensions(date=w.dims.date, product=dup_dim, customer=w.dims.customer, country=w.dims.country)
    got = {
        (r["table_name"], r["rule_name"]): r["violations"]
        for r in checks.constraint_check(w.cleaned, broken, bad_fact).collect()
    }
    assert got[("fact_sales", "country_key_exists")] == 1
    assert got[("dim_product", "key_unique")] == 1
    assert got[("dim_product", "name_unique")] == 1
    assert sum(got.values()) == 3


def test_fact_count_check_passes_when_counts_match(spark):
    w = _warehouse(spark)
    dated = w.analytics.where(F.col("invoice_date").isNotNull())
    assert checks.fact_count_check(dated, w.fact).first()[0] == "PASS"
