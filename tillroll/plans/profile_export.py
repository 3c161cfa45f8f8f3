"""Profile raw lines, export them as the staging CSV and publish the quality report.

The job computes the fourteen-metric report in one grouping pass, writes the
raw lines and the report as CSV under a target folder, reads the export back
and refuses to publish if the row counts differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.profiling import quality_report, raw_lines
from tillroll.runtime import materialize
from tillroll.sources.csv_files import csv_round_trip, write_quality_report, write_staging_csv


class RoundTripError(RuntimeError):
    """The CSV export did not read back with the same number of rows."""


def profile_and_export(spark: SparkSession, invoice_lines: DataFrame, target: str) -> DataFrame:
    root = target.rstrip("/")
    raw = raw_lines(invoice_lines, keep=())
    report = materialize(quality_report(invoice_lines))
    write_staging_csv(raw, f"{root}/staging_csv")
    check = csv_round_trip(spark, raw, f"{root}/staging_csv").first()
    if not check["same_row_count"]:
        raise RoundTripError(
            f"export has {check['exported_rows']} rows, raw lines {check['original_rows']}"
        )
    write_quality_report(report, f"{root}/quality_report")
    return report
