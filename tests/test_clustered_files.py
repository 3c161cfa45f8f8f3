"""Clustered tables: a filter on any layout column leaves most files out."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.sources.storage import write_clustered


@pytest.fixture
def many_files(spark):
    """Write 64 files, as a large table would, instead of few because the rows are few."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def share_read(path: str, column: str, values: list) -> float:
    """Mean share of row groups whose minimum and maximum admit a value of `column`."""
    groups = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.to_arrow_schema().names.index(column)
        groups += [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
    return sum(g.has_min_max and g.min <= v <= g.max for g in groups for v in values) / len(groups) / len(values)


def test_every_layout_column_prunes(spark, many_files, tmp_path):
    rows = spark.range(60_000).select(
        (F.xxhash64("id", F.lit(1)) % 400).cast("int").alias("day"),
        F.when(F.col("id") % 9 > 0, F.format_string("%05dA", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(5000)))).alias("product"),
        # a third of all rows belongs to one customer
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(9000))).cast("int").alias("customer"),
        F.col("id").alias("line"),
    )
    path = str(tmp_path / "table")
    write_clustered(rows, path, ["day", "product", "customer"])
    assert spark.read.parquet(path).exceptAll(rows).count() == 0 and spark.read.parquet(path).count() == 60_000
    assert share_read(path, "day", [-300, 5, 250]) < 0.4
    assert share_read(path, "product", ["00100A", "02500A", "04900A"]) < 0.4
    # half of all files hold that customer, and the others share what is left
    assert share_read(path, "customer", [1000, 5000, 8500]) < 0.55


def test_missing_and_equal_values(spark, many_files, tmp_path):
    rows = spark.createDataFrame([(None, None, i) for i in range(5)] + [(1, "É", 9)] * 3, "a int, b string, c long")
    write_clustered(rows, str(tmp_path / "odd"), ["a", "b"])
    write_clustered(rows.limit(0), str(tmp_path / "none"), ["a", "b"])
    assert sorted(spark.read.parquet(str(tmp_path / "odd")).collect(), key=str) == sorted(rows.collect(), key=str)
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0
