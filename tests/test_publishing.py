"""Published reports stay on the star schema that was current when they began."""

from __future__ import annotations

import uuid

from tests.compare import assert_same
from tillroll.plans import publishing
from tillroll.plans.jobs_sql import SALES_REPORTS_SQL
from tillroll.plans.warehouse import Warehouse
from tillroll.runtime import checkpoint_root


def test_a_new_star_schema_does_not_mix_into_running_reports(spark, small_folder, monkeypatch):
    root = f"{checkpoint_root(spark).rstrip('/')}/test-reports-{uuid.uuid4().hex}"
    sales, other = publishing.SalesReports(spark, root), publishing.SalesReports(spark, root)
    warehouse = Warehouse.from_folder(spark, small_folder)
    part = Warehouse(warehouse.staging.where("staging_id % 3 = 0"))
    sales.store_star(warehouse)
    report, item = publishing.REPORTS["country_performance"]

    def replace_meanwhile(fact, dims):
        other.store_star(part)
        return report(fact, dims)

    monkeypatch.setitem(publishing.REPORTS, "country_performance", (replace_meanwhile, item))
    sales.publish()
    assert_same(sales.figures(), small_folder, SALES_REPORTS_SQL)
    monkeypatch.undo()
    before = sales.figures()
    other.publish()
    revenue = "report = 'sales_kpis' and measure = 'total_net_revenue'"
    assert sales.figures().where(revenue).first() != before.where(revenue).first()
