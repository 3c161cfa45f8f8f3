"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import contextlib
import io

from tillroll.operators import checks, reports
from tillroll.plans.warehouse import Warehouse


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_limits_copy_groups_before_the_shuffle(spark, small_folder):
    plan = _plan(Warehouse.from_folder(spark, small_folder).cleaned)
    partial = plan.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in plan
    # the partial limit sits below (after, in the printed tree) the exchange
    assert plan.rfind("Partial") > plan.find("Exchange")


def test_single_readers_store_nothing_and_read_few_columns(spark, small_folder):
    w = Warehouse.from_folder(spark, small_folder)
    plan = _plan(checks.revenue_totals(w.analytics))
    assert "stored" not in vars(w)
    assert "imported_at" not in plan[plan.find("ReadSchema"):].split("\n")[0]


def test_monthly_window_runs_over_aggregated_months(spark, small_folder):
    w = Warehouse.from_folder(spark, small_folder)
    plan = _plan(reports.monthly_growth(w.fact_with(), w.dims))
    window = plan.find("Window [lag(")
    assert window != -1
    below = plan[window:]
    # between the window and the scans there is a final aggregate of months
    assert below.find("HashAggregate") != -1
    assert below.find("HashAggregate") < below.find("Scan")
    assert not {"product", "customer", "country"} & set(vars(w.dims))


def test_small_dimensions_are_broadcast(spark, small_folder):
    w = Warehouse.from_folder(spark, small_folder)
    plan = _plan(w.fact)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
