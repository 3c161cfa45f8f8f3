"""The stage-run audit log: one appended row per finished stage of a run.

Plain Parquet has no transactions, so the log assumes a single writer and
appends a stage's row only after the stage's table is written.  Each run
reserves its audit ids up front (the log's largest id plus 1, 2, 3 in stage
order); before appending, the writer checks whether that id is already logged,
so a restarted run never logs a stage twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import dense_keys
from tillroll.schemas import AUDIT_LOG
from tillroll.sources.storage import read_if_exists


def audit_history(log: DataFrame) -> DataFrame:
    """Every log row, newest first, with its 1-based ``recency_rank``."""
    ranked = dense_keys(log, [F.desc("executed_at"), F.desc("audit_id")], "recency_rank")
    return ranked.select(*[f.name for f in AUDIT_LOG.fields], "recency_rank")


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The log at ``path``, or None when nothing has been logged there yet."""
    return read_if_exists(spark, path, AUDIT_LOG)


def max_audit_id(spark: SparkSession, path: str) -> int:
    log = read_log(spark, path)
    if log is None:
        return 0
    value = log.agg(F.max("audit_id")).first()[0]
    return int(value or 0)


def is_logged(spark: SparkSession, path: str, audit_id: int) -> bool:
    log = read_log(spark, path)
    return log is not None and log.where(F.col("audit_id") == audit_id).limit(1).count() > 0


def audit_row(
    spark: SparkSession, audit_id: int, step: str, source_rows: int, output_rows: int
) -> DataFrame:
    executed_at = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame(
        [(audit_id, step, source_rows, output_rows, source_rows - output_rows, executed_at)],
        AUDIT_LOG,
    )


def append_audit(
    spark: SparkSession, path: str, audit_id: int, step: str, source_rows: int, output_rows: int
) -> bool:
    """Append one stage row unless ``audit_id`` is already logged; True if written."""
    if is_logged(spark, path, audit_id):
        return False
    audit_row(spark, audit_id, step, source_rows, output_rows).coalesce(1).write.mode(
        "append"
    ).parquet(path)
    return True
