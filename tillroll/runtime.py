"""Session-level helpers: where to write intermediate data and how to cut lineage.

Intermediate results live under the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  When that
setting is missing and Spark runs in local mode, a fresh folder under the
system temp directory is used; on a cluster a missing setting is an error,
because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and scratch tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a shared folder; tillroll writes "
                "intermediate layers there"
            )
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The shared folder as the session names it, which later sessions find again."""
    return (spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_root(spark)).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint root for ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tillroll-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it with lineage cut.

    Used where several consumers read one intermediate result, or where
    partition-local positions must stay fixed between two passes.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    For wide intermediate layers read by several consumers that each need a
    few columns: unlike checkpoint files, Parquet lets every reader prune
    columns and push filters into the scan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
