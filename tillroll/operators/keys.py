"""Dense surrogate keys and in-group positions without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
partition.  Instead rows are range-partitioned by the order, each partition is
sorted and written out once (so partition membership and positions cannot
change between passes), the rows per partition are counted, and each partition
adds the running total of the partitions before it to its local positions.  The
offsets table has one row per partition, a bound fixed by the plan rather than
by the data, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import materialize

_PID = "_part"
_POS = "_pos"


def dense_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    key_type: str = "bigint",
) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order_by``.

    ``order_by`` must be a total order (end it with a unique column);
    otherwise ties are numbered in an arbitrary but fixed way.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    df = materialize(df)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    spans = ranged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(_POS).alias("_first")
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    keyed = ranged.join(F.broadcast(spans.select(_PID, "_first", "_offset")), _PID)
    key = F.lit(start) + F.col("_offset") + (F.col(_POS) - F.col("_first"))
    return keyed.withColumn(name, key.cast(key_type)).drop(_PID, _POS, "_first", "_offset")


def rank_within_groups(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: str,
    name: str,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its group.

    Equal to ``row_number() OVER (PARTITION BY group ORDER BY order_by)`` with
    NULL group values equal to each other, but a large group is spread over
    many range partitions instead of landing in one task: each row gets its
    global position in (group, order) order, and its rank is that position
    minus the position of its group's first row.  Spark splits a hot group in
    the join with those first positions.
    """
    group = F.struct(*[F.col(c) if isinstance(c, str) else c for c in group_by])
    with_group = df.withColumn("_grp", group)
    positioned = dense_keys(with_group, [F.col("_grp"), F.col(order_by)], "_gpos")
    firsts = positioned.groupBy("_grp").agg(F.min("_gpos").alias("_gfirst"))
    ranked = positioned.join(firsts, "_grp")
    return ranked.withColumn(name, (F.col("_gpos") - F.col("_gfirst") + 1).cast("int")).drop(
        "_grp", "_gpos", "_gfirst"
    )
