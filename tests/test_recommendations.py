"""Recommendations name new products only, and foresee later purchases far better than chance."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.operators import recommendations, star
from tillroll.plans.warehouse import Warehouse

AS_OF = dt.datetime(2023, 12, 1)


def products_by_customer(lines) -> dict[str, set]:
    rows = lines.groupBy("customer_key").agg(F.collect_set("product_key")).collect()
    return {customer: set(products) for customer, products in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_recommended_products_are_new_and_likely(spark, scale):
    warehouse = Warehouse.from_folder(spark, os.path.join(data_root(), scale))
    fact, dims = warehouse.fact_with("customer_key", "product_key"), warehouse.dims
    bought = recommendations.purchases(fact).select("customer_key", "product_key", "invoice_datetime").persist()
    known = products_by_customer(bought.where(F.col("invoice_datetime") < F.lit(AS_OF)))
    later = products_by_customer(bought.where(F.col("invoice_datetime") >= F.lit(AS_OF)))
    sold = set().union(*known.values())
    found = recommendations.product_recommendations(fact, dims, AS_OF)
    rows = found.join(dims.customer, "customer_id").join(dims.product, "stock_code").orderBy("customer_key", "rank").collect()

    hits = expected = customers = 0
    for customer, products in known.items():
        own = [r for r in rows if r["customer_key"] == customer]
        choice = sold - products
        assert [r["rank"] for r in own] == list(range(1, min(10, len(choice)) + 1))
        assert [r["score"] for r in own] == sorted((r["score"] for r in own), reverse=True)
        picked = {r["product_key"] for r in own}
        assert len(picked) == len(own) and picked <= choice
        wanted = later.get(customer, set()) & choice
        if wanted:
            hits += len(picked & wanted)
            expected += len(picked) * len(wanted) / len(choice)
            customers += 1
    if scale == "sf0.01":
        assert customers >= 100 and hits >= 2 * expected


def test_a_customer_who_knows_nearly_all_gets_the_rest(spark):
    """Sales made up for the test: one customer bought all but two products, one is new later."""
    early, late = dt.datetime(2023, 5, 1), dt.datetime(2023, 12, 5)
    lines = [(2, p, early) for p in range(2, 30)] + [(3, p, early) for p in range(20, 32)] + [(4, 2, late), (3, 40, late)]
    fact = spark.createDataFrame(lines, "customer_key int, product_key int, invoice_datetime timestamp_ntz")
    fact = fact.withColumns({"is_completed": F.lit(1), "has_customer_id": F.lit(1)})
    customers = spark.range(2, 5).select(F.col("id").cast("int").alias("customer_key"), F.col("id").cast("string").alias("customer_id"))
    products = spark.range(2, 41).select(F.col("id").cast("int").alias("product_key"), F.col("id").cast("string").alias("stock_code"))
    dims = star.Dimensions(date=None, product=products, customer=customers, country=None)
    found = recommendations.product_recommendations(fact, dims, AS_OF).collect()
    assert {r["stock_code"] for r in found if r["customer_id"] == "2"} == {"30", "31"}
    assert sum(r["customer_id"] == "3" for r in found) == 10 and {r["customer_id"] for r in found} == {"2", "3"}
    assert recommendations.product_recommendations(fact.limit(0), dims, AS_OF).count() == 0
