"""Values at the edge of each rule, with answers worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tillroll.functions.money import signed_percent
from tillroll.operators.approx import CLEANED_METRICS
from tillroll.operators.cancellations import cancellation_matches
from tillroll.operators.profiling import standardize_columns
from tillroll.plans import jobs
from tillroll.plans.builds import LayerStore
from tillroll.plans.jobs_sql import DISTINCT_COUNTS_BY_SPAN_SQL
from tillroll.sources import csv_files
from tillroll.sources.tables import read_invoice_lines

HEADER = "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"


def test_staging_files_keep_blank_lines_and_exact_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f'{HEADER}\r\n1,A,"x, ""y""",2,2023-01-01 10:00:00,1.50000,7.0,UK\r\n\r\n2,B,,1.5,2023-02-30 10:00:00,1.23456,,UK'.encode())
    (tmp_path / "b.csv").write_text(HEADER)
    (tmp_path / "c.csv").write_text(f"{HEADER}\n3,C, z ,+4,,-2,8,FR\n")
    rows = csv_files.load_staging_csv(spark, str(tmp_path)).drop("imported_at").orderBy("staging_id").collect()
    when = dt.datetime(2023, 1, 1, 10)
    assert [tuple(r) for r in rows] == [
        (1, "1", "A", 'x, "y"', 2, when, Decimal("1.5000"), "7.0", "UK"),
        (2, None, None, None, None, None, None, None, None),
        (3, "2", "B", None, None, None, None, None, "UK"),
        (4, "3", "C", " z ", 4, None, Decimal("-2.0000"), "8", "FR"),
    ]


def test_export_with_a_line_break_reads_back_whole(spark, small_folder, tmp_path):
    lines = read_invoice_lines(spark, small_folder).limit(20).withColumn("description", F.lit('two\nlines, "quoted"'))
    csv_files.write_staging_csv(lines, str(tmp_path / "out"))
    row = csv_files.csv_round_trip(spark, lines, str(tmp_path / "out")).first()
    assert (row["original_rows"], row["exported_rows"]) == (20, 20)


def test_customer_numbers_with_a_fraction_are_missing(spark, small_folder):
    one = read_invoice_lines(spark, small_folder).limit(1).drop("customer_id")
    ids = ["12", " 12.0", "12.", "1.0000001", "1.5", "x", " ", None]
    lines = one.crossJoin(spark.createDataFrame([(i,) for i in ids], "customer_id string"))
    assert [r["customer_id"] for r in standardize_columns(lines).collect()] == [12, 12, 12, None, None, None, None, None]


def test_growth_is_rounded_once_and_keeps_signs(spark):
    money = [("12.3449", "100.0000", 12.34), ("1.0005", "8.0000", 12.51), ("-5", "40", -12.5), ("5", "-40", -12.5), ("5", "0", None)]
    rows = [(Decimal(a), Decimal(b), want) for a, b, want in money]
    table = spark.createDataFrame(rows, "part decimal(28,4), whole decimal(28,4), want double")
    for row in table.select(signed_percent(F.col("part"), F.col("whole")).alias("got"), "want").collect():
        assert row["got"] == row["want"]


def test_undated_cancellations_stay_unmatched(spark):
    columns = "analytics_id long, invoice_no string, stock_code string, customer_id string, quantity int, invoice_date timestamp_ntz, transaction_status string"
    day = dt.datetime(2023, 1, 1)
    rows = [(1, "1", "A", "7", 5, day, "Completed"), (2, "C2", "A", "7", -1, None, "Cancelled"), (3, "C3", "a", "7", -1, day, "Cancelled")]
    found = cancellation_matches(spark.createDataFrame(rows, columns)).collect()
    assert {r["cancel_analytics_id"]: r["sale_analytics_id"] for r in found} == {2: None, 3: 1}


def test_builds_replace_their_table_and_log_each_run(spark, small_folder):
    store = LayerStore(spark, small_folder)
    log = lambda: spark.read.parquet(store.log_path).where("pipeline_step = 'staging_to_cleaned'").count()
    rows = jobs.build_cleaned_layer(spark, small_folder).count()
    first, logged = store.table("cleaned").current_location(), log()
    assert jobs.build_cleaned_layer(spark, small_folder).count() == rows == store.table("cleaned").current().count()
    assert store.table("cleaned").current_location() != first and log() == logged + 1
    statuses = store.table("reports/cleaned_statuses").current()
    assert statuses.agg(F.sum("total_rows")).first()[0] == rows


def test_approximate_counts_are_close(spark, small_folder):
    cleaned = jobs.Warehouse.from_folder(spark, small_folder).cleaned
    exact = cleaned.agg(*[F.count_distinct(F.upper(column)).alias(metric) for metric, column in CLEANED_METRICS]).first().asDict()
    near = {r["metric"]: r["approx_count"] for r in jobs.approx_cardinality_profile(spark, small_folder).collect()}
    assert near.keys() == exact.keys()
    assert all(abs(near[metric] - n) <= 0.05 * n for metric, n in exact.items()), (near, exact)
    customers = {r["country_name"]: r["identified_customers"] for r in jobs.country_performance(spark, small_folder).collect()}
    for row in jobs.approx_country_customers(spark, small_folder).collect():
        assert abs(row[1] - customers[row["country_name"]]) <= 0.05 * customers[row["country_name"]]


def test_distinct_counts_of_every_span_are_close(spark, small_folder):
    exact = {row[:3]: row[3] for row in duckdb_rows(small_folder, DISTINCT_COUNTS_BY_SPAN_SQL)[1]}
    near = {tuple(row)[:3]: row[3] for row in jobs.distinct_counts_by_span(spark, small_folder).collect()}
    assert near.keys() == exact.keys() and len(near) > 100
    assert all(abs(near[span] - n) <= 0.05 * n for span, n in exact.items())


def test_every_identified_customer_has_a_cluster(spark, small_folder):
    clustered = jobs.customer_clusters(spark, small_folder)
    assert clustered.select("customer_id").distinct().count() == jobs.customer_rfm(spark, small_folder).count()


def test_one_carriage_return_ends_a_line_and_others_belong_to_the_field(spark, tmp_path):
    """Made-up lines: a stray carriage return makes a number unreadable."""
    (tmp_path / "a.csv").write_bytes(f'{HEADER}\r\n1,A,x,5,2023-01-01 10:00:00,2,7,UK\r\n2,A,x,"5\r",2023-01-01 10:00:00,"2\r",7,UK\r\r\n'.encode())
    rows = csv_files.load_staging_csv(spark, str(tmp_path)).orderBy("staging_id").collect()
    assert [(r["quantity"], r["unit_price"] is None, r["country"]) for r in rows] == [(5, False, "UK"), (None, True, "UK\r")]
