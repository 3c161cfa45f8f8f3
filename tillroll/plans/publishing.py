"""The standing sales questions, answered from one stored star schema and published together.

A run stores the fact and its dimensions, makes them current by one record, and reads
nothing else for its reports.  The folders of a recorded schema never change, so a schema
stored meanwhile by another run does not mix into them.  Each report is a table of its
own; all of them replace the earlier ones by one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.operators import reports, star
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.storage import TableGroup

FACT_LAYOUT = ("date_key", "product_key", "customer_key", "country_key")

EVERYTHING = "'all'"
# Each report with the SQL expression that names what a row is about.
REPORTS = {
    "sales_kpis": (lambda fact, dims: reports.sales_kpis(fact), EVERYTHING),
    "monthly_growth": (reports.monthly_growth, "format_string('%04d-%02d', calendar_year, calendar_month)"),
    "country_performance": (reports.country_performance, "country_name"),
    "top_products": (reports.top_products, "stock_code"),
    "cancellation_rate": (lambda fact, dims: reports.cancellation_rate(fact), EVERYTHING),
    "top_customers": (reports.top_customers, "customer_id"),
}
# Numeric columns that say what a row is about.
ATTRIBUTES = ("product_key", "calendar_year", "calendar_month")


class SalesReports:
    """The stored star schema and published reports under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.star = TableGroup(spark, f"{root.rstrip('/')}/star")
        self.published = TableGroup(spark, f"{root.rstrip('/')}/reports")

    def store_star(self, warehouse: Warehouse) -> None:
        """Write the four dimensions and the fact, and make them current."""
        lines = self.star.store("analytics", warehouse.analytics)
        builders = {"date": star.dim_date, "product": star.dim_product, "customer": star.dim_customer, "country": star.dim_country}
        dims = star.Dimensions(**{name: self.star.store(f"dim_{name}", build(lines)) for name, build in builders.items()})
        self.star.store("fact_sales", star.fact_sales(lines, dims), FACT_LAYOUT)
        self.star.record()

    def publish(self) -> None:
        """Answer all questions from the current star schema and replace the published answers."""
        tables = self.star.latest()
        dims = star.Dimensions(**{name: tables[f"dim_{name}"] for name in ("date", "product", "customer", "country")})
        for name, (report, _) in REPORTS.items():
            self.published.store(name, report(tables["fact_sales"], dims).coalesce(1))
        self.published.record()

    def figures(self) -> DataFrame:
        """All published figures: ``report``, ``item``, ``measure`` and ``value``."""
        tables = self.published.latest()
        parts = [long_form(name, tables[name], item) for name, (_, item) in REPORTS.items()]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def long_form(name: str, report: DataFrame, item: str) -> DataFrame:
    """One row for each row and numeric column of a report."""
    measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in ATTRIBUTES]
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,2)").alias("value")) for m in measures]
    return report.select(F.lit(name).alias("report"), F.expr(item).alias("item"), F.inline(F.array(*values)))
