"""Parquet inputs of the warehouse.

``invoice_lines`` is the staged line table as the shop's loads deliver it;
``export_records`` holds the raw text lines of exported CSV files and
``audit_entries`` the stage-run log of earlier runs.  Readers only name the
folder; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import BUSINESS_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def read_export_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_records")


def read_audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_entries")


def staging_lines(invoice_lines: DataFrame) -> DataFrame:
    """The staging layer: load id, the eight business columns and the load time.

    ``line_id`` is the load id; it becomes ``staging_id`` and, through
    lineage, the id of the cleaned and analytics rows.
    """
    return invoice_lines.select(
        F.col("line_id").alias("staging_id"),
        *BUSINESS_COLUMNS,
        "imported_at",
    )
