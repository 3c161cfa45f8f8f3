"""Numbering, ranking and matching that spread over many tasks give the plain answers."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.keys import dense_keys, rank_within_groups


@pytest.fixture
def many_partitions(spark):
    """Keep Spark from joining small partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_dense_keys_range_path_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("g"), (F.col("id") * 7919 % 5000).alias("v")
    )
    got = dense_keys(df, [F.col("g"), F.col("v")], "k", start=2)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("g", "v")) + 1)
    assert sorted(got.select("g", "v", "k").collect()) == sorted(want.collect())


def test_rank_within_groups_on_a_hot_group(spark):
    # one group holds most rows, and NULL group values are equal to each other
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 10 < 8, F.lit("hot"))
        .otherwise(F.lit("cold")).alias("g"),
        ((F.col("id") * 7) % 3001).alias("o"),
    )
    got = rank_within_groups(df, ["g"], "o", "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(got.select("g", "o", "r").collect(), key=str) == sorted(want.collect(), key=str)


def test_cancelled_units_take_the_oldest_sold_units_left(spark, many_partitions):
    """Made-up lines: a busy customer and product and a quiet one, compared with a plain queue."""
    from tillroll.operators.cancellations import matched_units

    rng = random.Random(3)
    start = dt.datetime(2023, 1, 1)
    rows = [("c", "busy" if i % 10 else "quiet", start + dt.timedelta(minutes=i // 3), int(rng.random() < 0.45), i, rng.randint(1, 9)) for i in range(800)]
    queues, want = {}, collections.Counter()
    for _, product, _, cancels, i, units in sorted(rows, key=lambda r: r[2:5]):
        queue = queues.setdefault(product, [])
        if not cancels:
            queue += [i] * units
            continue
        want.update((i, sale) for sale in queue[:units] + [None] * (units - len(queue)))
        del queue[:units]
    events = spark.createDataFrame(
        rows, "_customer string, _product string, invoice_date timestamp_ntz, _cancels int, analytics_id long, units long"
    )
    got = [tuple(r) for r in matched_units(events).collect()]
    assert sorted(got, key=str) == sorted(((*pair, n) for pair, n in want.items()), key=str)
    assert any(sale is None for _, sale in want)


def test_percent_rounds_exact_halves_and_near_halves(spark):
    from tillroll.functions.money import percent

    rows = [
        (1, 8, 12.5, 12.5),  # 12.5 exactly
        (1, 32, 3.13, 3.12),  # 3.125: half up / half to even
        (3, 32, 9.38, 9.38),  # 9.375
        (0, 7, 0.0, 0.0),
        (5, 0, None, None),
        # 100 * a / b just below a half at the third decimal, with large counts
        (2_000_000_000 * 5 - 1, 2_000_000_000 * 1000, 0.5, 0.5),
        (12_344_999_999, 1_000_000_000_000, 1.23, 1.23),
    ]
    df = spark.createDataFrame(rows, "a long, b long, up double, even double")
    got = df.select(
        percent(F.col("a"), F.col("b")).alias("u"), percent(F.col("a"), F.col("b"), True).alias("e"), "up", "even"
    ).collect()
    for r in got:
        assert r["u"] == r["up"] and r["e"] == r["even"], r


def test_description_periods_go_on_across_partitions(spark, many_partitions):
    """Made-up lines: one product whose description changes now and then."""
    from tillroll.operators.history import product_description_history

    texts = [("Mug", "MUG", "Cup")[i % 2 if 100 <= i < 110 else 2 * (i // 90 % 2)] for i in range(600)]
    rows = [(i, "a" if i % 2 else "A", text, dt.datetime(2023, 1, 1) + dt.timedelta(minutes=i // 2)) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "analytics_id long, stock_code string, product_description string, invoice_date timestamp_ntz")
    got = product_description_history(lines).orderBy("period").collect()
    want = [(key, len(list(run))) for key, run in itertools.groupby(texts, str.upper)]
    assert [(r["product_description"].upper(), r["line_count"]) for r in got] == want
    assert [r["period"] for r in got] == list(range(1, len(want) + 1)) and {r["stock_code"] for r in got} == {"A"}


def test_only_lines_that_may_have_copies_are_compared(spark):
    """Made-up lines: numbers 0 to 99 once, 7 again in another spelling, and a busy one without a customer."""
    from tillroll.operators.cleaning import copy_key, deduplicate, split_by_copies

    rows = [(i, f"a{i}", "c") for i in range(100)] + [(100, "A7", "C")] + [(200 + i, "busy", None) for i in range(50)]
    lines = spark.createDataFrame(rows, "staging_id long, stock_code string, customer_id string")
    names = ["stock_code", "customer_id"]
    single, shared = split_by_copies(lines, copy_key(names))
    assert {r[0] for r in single.collect()} == set(range(100)) - {7}
    assert {r[0] for r in shared.collect()} == {7, 100, *range(200, 250)}
    assert sorted(r[0] for r in deduplicate(lines, names).collect()) == [*range(100), 200]


def test_lines_without_copies_stay_where_they_are(spark):
    """Even when the repeated hashes are too many for Spark's own broadcasts."""
    from tillroll.operators.cleaning import first_of_copies, split_by_copies

    lines = spark.range(4000).select("id", F.when(F.col("id") % 9 > 0, F.col("id") - F.col("id") % 2).alias("v"))
    key = [F.col("v")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        single, shared = split_by_copies(lines, key)
        assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
        kept = sorted(single.union(first_of_copies(shared, key, "id")).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    seen = set()
    assert kept == [row for row in lines.sort("id").collect() if row["v"] not in seen and not seen.add(row["v"])]


def test_a_full_bitmap_still_marks_every_repeated_hash(spark):
    from tillroll.operators.cleaning import WORDS_PER_ROW, marked_hashes

    hashes = spark.range(3000).select(F.xxhash64("id").alias("_hash"))
    marks, words = marked_hashes(hashes, max_words=WORDS_PER_ROW)
    want = {(h // 64 % words, h % 64) for (h,) in hashes.collect()}
    found = {(i, bit) for i, word in enumerate(marks.sort("_row").first()["_marks"]) for bit in range(64) if word >> bit & 1}
    assert (words, found) == (WORDS_PER_ROW, want)


def test_only_products_with_cancellations_are_matched(spark, monkeypatch):
    """Made-up lines: one customer cancels one of two products."""
    from tillroll.operators import cancellations

    seen, match = [], cancellations.matched_units
    monkeypatch.setattr(cancellations, "matched_units", lambda events: seen.append(events) or match(events))
    day = dt.datetime(2023, 1, 1)
    rows = [(1, "1", "Completed", 5, "a"), (2, "2", "Completed", 5, "b"), (3, "C3", "Cancelled", -2, "A")]
    lines = spark.createDataFrame(
        [(i, no, status, units, code, "c", day) for i, no, status, units, code in rows],
        "analytics_id long, invoice_no string, transaction_status string, quantity int, stock_code string, customer_id string, invoice_date timestamp_ntz",
    )
    found = cancellations.cancellation_matches(lines).select("cancel_analytics_id", "sale_analytics_id", "units").collect()
    assert found == [(3, 1, 2)]
    assert sorted(r["analytics_id"] for r in seen[0].collect()) == [1, 3]


@pytest.fixture
def complete_line(spark):
    """A made-up cleaned line that misses nothing."""
    return spark.sql(
        "select * from values (1L, 1L, '7', 'a', 'Mug', 2, timestamp_ntz'2023-01-05 10:00:00', 1.5000BD, 'c', 'Norway', 'Completed', 'Valid',"
        " timestamp'2023-01-06 00:00:00') as lines(cleaned_id, source_staging_id, invoice_no, stock_code, product_description, quantity,"
        " invoice_date, unit_price, customer_id, country, transaction_status, data_quality_flag, cleaned_at)"
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(12,4)"))


def test_complete_lines_dont_look_up_their_invoice(complete_line):
    from tillroll.operators.history import repair_invoice_gaps

    repaired = repair_invoice_gaps(complete_line)
    assert "Join" not in repaired._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["invoice_no"], r["filled_columns"], r["data_quality_flag"]) for r in repaired.collect()] == [("7", 0, "Valid")]


def test_lines_are_laid_out_before_measures_are_added(spark, complete_line, monkeypatch):
    from tillroll.plans import builds

    seen, enrich = [], builds.analytics_layer
    monkeypatch.setattr(builds, "analytics_layer", lambda rows: seen.append(rows) or enrich(rows))
    stored = builds.build_analytics(builds.LayerStore(spark, "made-up"), complete_line)
    assert "RepartitionByExpression" in seen[0]._jdf.queryExecution().logical().toString()
    assert [str(r["net_revenue"]) for r in stored.collect()] == ["3.0000"]


def test_looking_for_copies_hashes_each_line_once(spark):
    from tillroll.operators.cleaning import split_by_copies

    lines = spark.range(50).select((F.col("id") % 40).alias("value"))
    single, shared = split_by_copies(lines, [F.col("value")])
    assert sorted(r[0] for r in single.collect()) == list(range(10, 40))
    assert sorted(r[0] for r in shared.collect()) == sorted([*range(10)] * 2)
    for rows in (single, shared):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("xxhash64") == 1


def test_names_of_months_and_days(spark):
    from tillroll.functions.calendar import day_name, month_name

    days = spark.range(366).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    days = days.union(spark.sql("select cast(null as date)"))
    got = days.select(month_name("day"), day_name("day")).collect()
    want = days.select(F.date_format("day", "MMMM"), F.date_format("day", "EEEE")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert tuple(got[-1]) == (None, None)
