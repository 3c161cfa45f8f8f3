"""Appending batches of staged lines to a stored cleaned layer.

Shared by the daily merge and by the streaming jobs.  A batch is cleaned
and classified like a full rebuild; a line is kept unless it is a copy (by
the cleaning rules) of a line already stored or of a lower load id in the same
batch.  Because load ids grow with load order, merging batches in order gives
exactly the rows of a full rebuild.

Each batch is written to its own folder and recorded in an append-only batch
manifest after the write commits; a batch already in the manifest is never
written again, so replaying a batch (a restarted stream, a repeated merge)
changes nothing.  The stored layer is the union of the recorded folders.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import classify, copy_group, copy_key, first_of_copies, normalize_text, split_by_copies
from tillroll.schemas import CLEANED_COLUMNS
from tillroll.sources.storage import append_rows, read_if_exists

BATCHES = "batch string, part string, location string, recorded_at timestamp"


class BatchedLayer:
    """A table stored as one folder per committed batch, plus a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_batches"

    def _manifest(self) -> list:
        manifest = read_if_exists(self.spark, self.manifest_path, BATCHES)
        # one row per committed batch and part: bounded by the number of batches
        return [] if manifest is None else manifest.collect()

    def committed(self) -> dict[str, dict[str, str]]:
        out: dict[str, dict[str, str]] = {}
        for r in self._manifest():
            out.setdefault(r["batch"], {})[r["part"]] = r["location"]
        return out

    def locations(self, part: str, before: str | None = None) -> list[str]:
        """Folders of ``part`` for every committed batch (ordered before ``before``)."""
        return [
            parts[part]
            for batch, parts in sorted(self.committed().items())
            if part in parts and (before is None or batch < before)
        ]

    def read(self, part: str, schema: str, before: str | None = None) -> DataFrame:
        paths = self.locations(part, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, batch: str, main: str, rows: DataFrame, parts: dict[str, Callable[[DataFrame], DataFrame]]) -> bool:
        """Write ``rows`` as the part ``main`` of ``batch``, and others made from what was written.

        False, with nothing written, when the batch was already committed.
        """
        if batch in self.committed():
            return False
        locations = {part: f"{self.root}/{part}/batch={batch}-{uuid.uuid4().hex[:8]}" for part in (main, *parts)}
        rows.write.mode("errorifexists").parquet(locations[main])
        written = self.spark.read.schema(rows.schema).parquet(locations[main])
        for part, derive in parts.items():
            derive(written).coalesce(1).write.mode("errorifexists").parquet(locations[part])
        now = dt.datetime.now(dt.timezone.utc)
        append_rows(self.spark, self.manifest_path, [(batch, part, at, now) for part, at in locations.items()], BATCHES)
        return True


# Rows per output file when a batch is appended.
ROWS_PER_FILE = 2_000_000


def compact(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` in as many partitions as ROWS_PER_FILE needs, so appends add few files."""
    rows = df.count() if rows is None else rows
    return df.coalesce(max(1, -(-rows // ROWS_PER_FILE)))


CLEANED_SCHEMA = (
    "cleaned_id bigint, source_staging_id bigint, invoice_no string, stock_code string,"
    " product_description string, quantity int, invoice_date timestamp_ntz,"
    " unit_price decimal(12,4), customer_id string, country string,"
    " transaction_status string, data_quality_flag string, cleaned_at timestamp"
)


def new_cleaned_lines(
    batch: DataFrame,
    stored: DataFrame,
    extra: tuple[str, ...] = (),
    order_by: str = "staging_id",
) -> DataFrame:
    """Cleaned lines of ``batch`` that copy neither a stored line nor an earlier one of the batch.

    ``order_by`` says which lines of the batch are earlier: by default, those with a lower id.

    Copies share their invoice time, so only stored lines from the span of times
    in the batch are read; Parquet skips the files and row groups outside it.  Only
    lines that share a hash with another are compared by value.
    ``extra`` batch columns are carried through.
    """
    lines, key = normalize_text(batch), copy_key()
    first, last = lines.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    when = F.col("invoice_date")
    near = when.isNull() if first is None else when.isNull() | when.between(
        F.lit(str(first)).cast("timestamp_ntz"), F.lit(str(last)).cast("timestamp_ntz")
    )
    single, shared, seen = split_by_copies(lines, key, stored.where(near))
    earliest = first_of_copies(shared, key, order_by).withColumn("_grp", copy_group())
    unseen = earliest.join(seen.select(copy_group().alias("_grp")), "_grp", "left_anti").drop("_grp")
    return classify(single.union(unseen), extra).select(*CLEANED_COLUMNS, *extra)


def batch_label(number: int) -> str:
    """Zero-padded so that text order is batch order."""
    return f"{number:012d}"


__all__ = [
    "BATCHES",
    "BatchedLayer",
    "CLEANED_SCHEMA",
    "batch_label",
    "new_cleaned_lines",
]
