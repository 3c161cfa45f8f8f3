"""Cancellation matching: each cancelled unit with the sold unit it reverses.

A cancellation takes its units from earlier completed lines of the same customer
and product (both compared ignoring case), the oldest units not yet cancelled
first.  A sale is never cancelled beyond its units, and one cancellation can
reverse parts of several sales.  At the same minute, sales come before
cancellations.  Units for which no earlier sale is left stay without a sale, as do
lines without a customer, product or date.

With sold units and cancelled units of a pair numbered 1, 2, 3... the work is two
scans over sorted lines:

1. Running sums number the sold units.  A cancellation can't take more than was
   sold before it, so the units taken so far are those cancelled, plus the lowest
   value that ``sold - cancelled`` has had (at most 0).
2. Sales and cancellations then cover the same numbers.  Sorted by the last unit
   of each, from the highest, every stretch between two such ends belongs to the
   sale and the cancellation seen last.

Both scans sort over the whole cluster, so that a busy pair spans many partitions;
one row per partition and pair carries sums and last lines on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.runtime import materialize

PAIR = ["_customer", "_product"]


def _so_far(*order: Column | str, last: int = Window.currentRow) -> WindowSpec:
    """A pair's rows in the same partition, up to this one or the one before (-1)."""
    return Window.partitionBy("_part", *PAIR).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)


def _parts_before() -> WindowSpec:
    """A pair's summaries of the partitions before."""
    return Window.partitionBy(*PAIR).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def _ranged(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows sorted into partitions by pair and ``order``, with the partition's number."""
    return materialize(rows.repartitionByRange(*PAIR, *order).withColumn("_part", F.spark_partition_id()))


def numbered_units(events: DataFrame) -> DataFrame:
    """Sales and cancellations with the numbers of the units they sell or take: above `_from`, up to `_to`.

    ``events`` has the pair, `invoice_date`, `_cancels` (0 or 1), `analytics_id` and positive `units`.
    """
    order = ["invoice_date", "_cancels", "analytics_id"]
    so_far, before = _so_far(*order), _so_far(*order, last=-1)
    units_of = lambda kind: F.sum(F.when(F.col("_cancels") == kind, F.col("units")).otherwise(0))
    lines = _ranged(events, *order).withColumns({"_sold": units_of(0).over(so_far), "_cancelled": units_of(1).over(so_far)})
    lines = lines.withColumn("_left", F.col("_sold") - F.col("_cancelled"))
    lines = lines.withColumns({"_low": F.min("_left").over(so_far), "_low_before": F.min("_left").over(before)})

    parts = lines.groupBy("_part", *PAIR).agg(
        F.max("_sold").alias("_sold"), F.max("_cancelled").alias("_cancelled"), F.min("_left").alias("_low")
    )
    earlier = lambda column: F.coalesce(F.sum(column).over(_parts_before()), F.lit(0))
    parts = parts.select("_part", *PAIR, "_low", earlier("_sold").alias("_sold0"), earlier("_cancelled").alias("_cancelled0"))
    left = F.col("_sold0") - F.col("_cancelled0")
    parts = parts.withColumn("_low0", F.least(F.lit(0), F.min(left + F.col("_low")).over(_parts_before()))).drop("_low")

    sold, cancelled = F.col("_sold") + F.col("_sold0"), F.col("_cancelled") + F.col("_cancelled0")
    taken = cancelled + F.least("_low0", left + F.col("_low"))
    taken_before = cancelled - F.col("units") + F.least("_low0", left + F.col("_low_before"))
    sells = F.col("_cancels") == 0
    return lines.join(parts, ["_part", *PAIR]).select(
        *PAIR, "_cancels", "analytics_id", "units",
        F.when(sells, sold - F.col("units")).otherwise(taken_before).alias("_from"),
        F.when(sells, sold).otherwise(taken).alias("_to"),
    )


def matched_units(events: DataFrame) -> DataFrame:
    """`cancel_id`, `sale_id` and `units` for every sale that a cancellation reverses in part or whole.

    Units that find no sale have a row with a NULL `sale_id`.
    """
    numbered = materialize(numbered_units(events))
    line = F.struct("analytics_id", "_from")
    ends = numbered.where("_to > _from").groupBy(*PAIR, "_to").agg(
        F.max(F.when(F.col("_cancels") == 0, line)).alias("_sale"), F.max(F.when(F.col("_cancels") == 1, line)).alias("_cancel")
    )
    ends = _ranged(ends, F.desc("_to"))
    so_far = _so_far(F.desc("_to"))
    owners = ("_sale", "_cancel")
    lowest = [F.min_by(owner, F.when(F.col(owner).isNotNull(), F.col("_to"))).alias(owner) for owner in owners]
    carried = ends.groupBy("_part", *PAIR).agg(*lowest).select(
        "_part", *PAIR, *[F.last(owner, ignorenulls=True).over(_parts_before()).alias(f"{owner}0") for owner in owners]
    )
    here = ends.withColumns({owner: F.last(owner, ignorenulls=True).over(so_far) for owner in owners})
    stretches = here.join(carried, ["_part", *PAIR]).withColumns({owner: F.coalesce(owner, f"{owner}0") for owner in owners})
    matched = stretches.where("_cancel is not null").select(
        F.col("_cancel.analytics_id").alias("cancel_id"),
        F.col("_sale.analytics_id").alias("sale_id"),
        (F.col("_to") - F.greatest("_sale._from", "_cancel._from")).alias("units"),
    )
    unmatched = F.col("units") - (F.col("_to") - F.col("_from"))
    rest = numbered.where("_cancels = 1").select(F.col("analytics_id").alias("cancel_id"), F.lit(None).cast("long").alias("sale_id"), unmatched.alias("units"))
    return matched.union(rest.where("units > 0"))


def cancellation_matches(analytics: DataFrame) -> DataFrame:
    """One row per cancellation line and sale that it reverses, with the units and the hours between.

    Units without a sale form a row of their own with NULL sale columns.
    """
    sales = analytics.where("transaction_status = 'Completed'")
    cancels = analytics.where("transaction_status = 'Cancelled'")
    event = lambda lines, cancels, units: lines.select(
        fold("customer_id").alias("_customer"), fold("stock_code").alias("_product"), "invoice_date",
        F.lit(cancels).alias("_cancels"), "analytics_id", units.cast("long").alias("units"),
    )
    taken = event(cancels, 1, -F.col("quantity")).dropna(subset=[*PAIR, "invoice_date"]).where("units > 0")
    given = event(sales, 0, F.col("quantity")).where("invoice_date is not null and units > 0")
    # sales of a pair without any cancellation match nothing
    events = given.join(taken.select(*PAIR).distinct(), PAIR, "left_semi").select(*taken.columns).union(taken)
    sold = sales.select(*[F.col(c).alias(f"sale_{c}") for c in ("analytics_id", "invoice_no", "invoice_date", "quantity")])
    out = cancels.join(matched_units(events), F.col("analytics_id") == F.col("cancel_id"), "left").join(
        sold, F.col("sale_id") == F.col("sale_analytics_id"), "left"
    )
    return out.select(
        F.col("analytics_id").alias("cancel_analytics_id"),
        F.col("invoice_no").alias("cancel_invoice_no"),
        "stock_code",
        "customer_id",
        F.col("quantity").alias("cancel_quantity"),
        F.col("invoice_date").alias("cancel_invoice_date"),
        "sale_analytics_id",
        "sale_invoice_no",
        "sale_invoice_date",
        "sale_quantity",
        F.coalesce("units", F.greatest(-F.col("quantity"), F.lit(0)).cast("long")).alias("units"),
        (F.timestamp_diff("MINUTE", F.col("sale_invoice_date"), F.col("invoice_date")) / 60.0).alias("hours_after_sale"),
    )
