"""Restart safety of the warehouse refresh and exactness of the daily merge."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.plans.incremental import DailyMerge, incremental_cleaned_merge
from tillroll.plans.jobs_sql import CLEANED_LAYER_SQL
from tillroll.plans.refresh import RefreshStopped, WarehouseRefresh
from tillroll.runtime import checkpoint_root
from tillroll.sources.tables import read_audit_entries, read_invoice_lines, staging_lines


def _target(spark, name):
    return f"{checkpoint_root(spark).rstrip('/')}/test-{name}-{uuid.uuid4().hex}"


def _rows(df, drop):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_refresh_resumes_after_a_stop(spark, small_folder):
    staging = staging_lines(read_invoice_lines(spark, small_folder))
    log = read_audit_entries(spark, small_folder)
    base = log.agg({"audit_id": "max"}).first()[0]

    straight = WarehouseRefresh(spark, staging, _target(spark, "straight"), log)
    straight.run()

    stopped = WarehouseRefresh(spark, staging, _target(spark, "stopped"), log)
    with pytest.raises(RefreshStopped):
        stopped.run(stop_after="dim_customer")
    resumed = WarehouseRefresh(spark, staging, stopped.target, log)
    rows = resumed.run().collect()

    assert sorted(r["audit_id"] for r in rows) == [base + 1, base + 2, base + 3]
    assert [r["pipeline_step"] for r in sorted(rows, key=lambda r: r["audit_id"])] == [
        "staging_to_cleaned",
        "cleaned_to_analytics",
        "analytics_to_fact_sales",
    ]
    assert resumed.audit_log().count() == log.count() + 3
    loads = {"cleaned": ["cleaned_at"], "analytics": ["created_at"], "fact_sales": ["created_at"]}
    a, b = straight.tables(), resumed.tables()
    assert set(a) == set(b) == {
        "cleaned", "analytics", "dim_date", "dim_product", "dim_customer", "dim_country", "fact_sales"
    }
    for table in a:
        assert _rows(a[table], loads.get(table, [])) == _rows(b[table], loads.get(table, []))

    again = resumed.run().collect()
    assert sorted(r["audit_id"] for r in again) == [base + 4, base + 5, base + 6]
    c = resumed.tables()
    for table in a:
        assert _rows(a[table], loads.get(table, [])) == _rows(c[table], loads.get(table, []))


def test_daily_merge_equals_full_rebuild(spark, small_folder):
    staging = staging_lines(read_invoice_lines(spark, small_folder))
    target = _target(spark, "merge")
    cut_off = dt.date(2024, 2, 20)
    merged = incremental_cleaned_merge(spark, staging, target, cut_off)
    assert_same(merged, small_folder, CLEANED_LAYER_SQL, ("cleaned_at",))

    again = DailyMerge(spark, staging, target)
    days = list(again.load_days(cut_off))
    assert days and not again.merge(days[-1])
    again.merged.discard(days[-1].isoformat())
    assert again.merge(days[-1])
    assert_same(again.layer_rows(), small_folder, CLEANED_LAYER_SQL, ("cleaned_at",))
    log = spark.read.parquet(f"{target}/audit_log")
    assert log.count() == len(days) + 2


def test_catch_up_passes_equal_day_by_day(spark, small_folder):
    staging = staging_lines(read_invoice_lines(spark, small_folder))
    target = _target(spark, "catch-up")
    merged = incremental_cleaned_merge(spark, staging, target, dt.date(2023, 10, 1), days_per_pass=31)
    assert_same(merged, small_folder, CLEANED_LAYER_SQL, ("cleaned_at",))
    log = spark.read.parquet(f"{target}/audit_log")
    days = DailyMerge(spark, staging, target).load_days(dt.date(2023, 10, 1))
    assert log.count() == len(days) + 1
    assert log.where("pipeline_step = 'daily_merge_to_cleaned'").agg({"source_rows": "sum"}).first()[0] == sum(days.values())


@pytest.mark.parametrize("stop_at", ["layer", "audit", "progress"])
def test_merge_stopped_after_any_write_logs_the_day_once(spark, small_folder, stop_at, monkeypatch):
    staging = staging_lines(read_invoice_lines(spark, small_folder)).where("imported_at < '2023-02-01'")
    target = _target(spark, f"stopped-{stop_at}")
    merge = DailyMerge(spark, staging, target)
    merge.start(dt.date(2023, 1, 20))
    day, lines = next(iter(merge.load_days(dt.date(2023, 1, 20)).items()))

    def stop(*_):
        raise InterruptedError

    record = merge._record
    if stop_at == "layer":  # right after the lines are stored
        monkeypatch.setattr("tillroll.plans.incremental.read_log", stop)
    else:  # before or after progress is written, the audit row being there
        after = stop_at == "progress"
        monkeypatch.setattr(merge, "_record", lambda c, i: record(c, i) if after or None in c.values() else stop())
    if stop_at == "progress":
        merge.merge(day, lines)
    else:
        with pytest.raises(InterruptedError):
            merge.merge(day, lines)
    monkeypatch.undo()
    again = DailyMerge(spark, staging, target)
    assert again.merge(day, lines) == (stop_at != "progress")
    rows = spark.read.parquet(f"{target}/audit_log").where("pipeline_step = 'daily_merge_to_cleaned'").collect()
    stored = again.layer_rows().join(staging.where(F.to_date("imported_at") == F.lit(day)), F.col("cleaned_id") == F.col("staging_id")).count()
    assert [(r["source_rows"], r["output_rows"]) for r in rows] == [(lines, stored)] and stored > 0
