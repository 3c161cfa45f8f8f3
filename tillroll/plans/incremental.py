"""Daily merge of newly loaded lines into a stored cleaned layer.

The layer starts as a full rebuild over the lines loaded before a cut-off;
every later load day (UTC date of ``imported_at``) is then merged in date
order with ``new_cleaned_lines``, which keeps a line unless it copies a line
already stored or a lower load id of the same day.  Each merge appends one
audit row.

The layer is one Parquet folder that merges append to.  Merging is
idempotent by content: a day merged a second time finds all its kept lines
already stored and inserts nothing, and a merge stopped part way leaves only
complete kept lines, so re-running it inserts exactly the missing ones.  A
small progress table reserves each day's audit id before anything is written
and records the day only after its audit row, so that a run taken up after a
stop at any point logs the day once, with all the lines it inserted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.audit import max_audit_id, read_log
from tillroll.plans.increments import CLEANED_SCHEMA, compact, new_cleaned_lines
from tillroll.runtime import materialize
from tillroll.schemas import AUDIT_LOG, CLEANED_COLUMNS, STAGE_CLEANED
from tillroll.sources.storage import append_rows, read_if_exists

MERGE_STEP = "daily_merge_to_cleaned"
INITIAL_BATCH = "initial"
MICROS_PER_DAY = 86_400_000_000
# A batch has a row when it is begun, without a count, and one when it is finished.
PROGRESS = "batch string, audit_id bigint, inserted bigint, recorded_at timestamp"


def load_day(imported_at: str = "imported_at") -> Column:
    """UTC calendar day of a load time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(imported_at) / MICROS_PER_DAY).cast("int"))


class DailyMerge:
    def __init__(self, spark: SparkSession, staging: DataFrame, target: str):
        root = target.rstrip("/")
        self.spark = spark
        self.staging = staging.withColumn("_load_day", load_day())
        self.layer_path = f"{root}/cleaned"
        self.progress_path = f"{root}/_merged"
        self.log_path = f"{root}/audit_log"
        progress = read_if_exists(spark, self.progress_path, PROGRESS)
        # two rows per merged day: bounded by the calendar
        rows = [] if progress is None else sorted(progress.collect(), key=lambda r: r["recorded_at"])
        self.merged = {r["batch"] for r in rows if r["inserted"] is not None}
        self.begun = {r["batch"]: r["audit_id"] for r in rows if r["batch"] not in self.merged}
        reserved = max((r["audit_id"] for r in rows), default=0)
        self.next_audit_id = max(max_audit_id(spark, self.log_path), reserved) + 1

    def stored(self) -> DataFrame:
        found = read_if_exists(self.spark, self.layer_path, CLEANED_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], CLEANED_SCHEMA)

    def _record(self, counts: dict[str, int | None], ids: dict[str, int]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(label, ids[label], inserted, now) for label, inserted in counts.items()]
        append_rows(self.spark, self.progress_path, rows, PROGRESS)

    def _merge(self, lines: DataFrame, sources: dict[str, int], step: str) -> None:
        """Merge staged ``lines``, whose ``_batch`` is one of the labels in ``sources``.

        Writes in this order: reserved audit ids, the lines, the audit rows, progress.
        """
        resumed = [label for label in sources if label in self.begun]
        ids = {label: self.begun[label] for label in resumed}
        for label in sources.keys() - ids.keys():
            ids[label] = 0
        for label in sorted(label for label, audit_id in ids.items() if not audit_id):
            ids[label], self.next_audit_id = self.next_audit_id, self.next_audit_id + 1
        self._record({label: None for label in sources if label not in resumed}, ids)
        inserted = dict.fromkeys(sources, 0)
        if resumed:  # what the stopped run had already stored
            known = lines.where(F.col("_batch").isin(resumed)).select(F.col("staging_id").alias("cleaned_id"), "_batch")
            inserted |= dict(self.stored().join(known, "cleaned_id").groupBy("_batch").count().collect())
        new = materialize(new_cleaned_lines(lines, self.stored(), extra=("_batch",)))
        counts = dict(new.groupBy("_batch").count().collect())
        compact(new.drop("_batch"), sum(counts.values())).write.mode("append").parquet(self.layer_path)
        for label, count in counts.items():
            inserted[label] += count
        log = read_log(self.spark, self.log_path)
        logged = set() if log is None else {r[0] for r in log.where(F.col("audit_id").isin(list(ids.values()))).select("audit_id").collect()}
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (ids[label], step, source, inserted[label], source - inserted[label], now)
            for label, source in sorted(sources.items())
            if ids[label] not in logged
        ]
        self.spark.createDataFrame(rows, AUDIT_LOG).coalesce(1).write.mode("append").parquet(self.log_path)
        self._record(inserted, ids)
        self.merged.update(sources)

    def start(self, before: dt.date) -> None:
        """Build the initial layer from lines loaded before ``before`` (UTC)."""
        if INITIAL_BATCH in self.merged:
            return
        initial = self.staging.where(F.col("_load_day") < F.lit(before)).withColumn("_batch", F.lit(INITIAL_BATCH))
        self._merge(initial, {INITIAL_BATCH: initial.count()}, STAGE_CLEANED)

    def load_days(self, since: dt.date) -> dict[dt.date, int]:
        """Lines per load day from ``since`` on, in one pass.

        One row per calendar day: bounded by the calendar, not by the data.
        """
        days = (
            self.staging.where(F.col("_load_day") >= F.lit(since))
            .groupBy("_load_day")
            .count()
            .collect()
        )
        return {r[0]: r[1] for r in sorted(days)}

    def merge(self, day: dt.date, lines: int | None = None) -> bool:
        """Merge the lines loaded on ``day``; False if that day was already merged."""
        if lines is None:
            lines = self.staging.where(F.col("_load_day") == F.lit(day)).count()
        return self.merge_days({day: lines}) == 1

    def merge_days(self, days: dict[dt.date, int]) -> int:
        """Catch up on several consecutive load days in one pass; returns days merged.

        Equal to merging the days one by one: load ids grow with load order,
        so within the run a line is dropped exactly when it copies a stored
        line or a lower load id of the same or an earlier day.  Each day
        still gets its own progress rows and audit row.
        """
        pending = {d: n for d, n in days.items() if d.isoformat() not in self.merged}
        if pending:
            lines = self.staging.where(F.col("_load_day").isin(list(pending)))
            lines = lines.withColumn("_batch", F.date_format("_load_day", "yyyy-MM-dd"))
            self._merge(lines, {d.isoformat(): n for d, n in pending.items()}, MERGE_STEP)
        return len(pending)

    def layer_rows(self) -> DataFrame:
        return self.stored().select(*CLEANED_COLUMNS)


def incremental_cleaned_merge(
    spark: SparkSession,
    staging: DataFrame,
    target: str,
    cut_off: dt.date = dt.date(2023, 10, 1),
    days_per_pass: int = 1,
) -> DataFrame:
    """Initial layer before ``cut_off``, then every later load day merged in order.

    ``days_per_pass`` > 1 catches up on a backlog of days in fewer passes.
    """
    merge = DailyMerge(spark, staging, target)
    merge.start(cut_off)
    days = list(merge.load_days(cut_off).items())
    if days_per_pass <= 1:
        for day, lines in days:
            merge.merge(day, lines)
    else:
        for i in range(0, len(days), days_per_pass):
            merge.merge_days(dict(days[i : i + days_per_pass]))
    return merge.layer_rows()
