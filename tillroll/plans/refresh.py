"""The warehouse refresh: staged lines to the star schema, stage by stage.

Stages run in a fixed order — cleaned, analytics, the four dimensions, the
fact — and each stage reads the tables the earlier stages wrote, not their
plans, so a resumed run continues from stored data.  After the cleaned,
analytics and fact tables are written, one audit row is appended for the
stage that ends there.

Restart safety comes from two records under the target folder:

* the manifest (``_manifest``) gets one row per committed table version and
  one per finished run; a table counts as written only once its row exists;
* audit ids are reserved when a run starts (largest logged id plus 1, 2, 3),
  and a stage's row is appended only if its id is not yet in the log.

A run stopped at any point and started again therefore resumes the same run:
finished tables are reused, the rest are written to fresh version folders,
and no stage is logged twice.  A run that finished is never resumed; the next
call starts a new run with new versions and three new audit rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import cleaned_layer
from tillroll.operators.enrichment import analytics_layer
from tillroll.operators.star import Dimensions, dim_country, dim_customer, dim_date, dim_product, fact_sales
from tillroll.plans.audit import append_audit
from tillroll.schemas import (
    ANALYTICS_COLUMNS,
    AUDIT_LOG,
    CLEANED_COLUMNS,
    STAGE_ANALYTICS,
    STAGE_CLEANED,
    STAGE_FACT,
)
from tillroll.sources.storage import append_rows, read_if_exists, write_clustered

MANIFEST = "run_id string, item string, location string, value bigint, recorded_at timestamp"

# Tables in write order, with the layout each is clustered by.
TABLES = (
    ("cleaned", ("to_date(invoice_date)", "transaction_status", "stock_code")),
    ("analytics", ("to_date(invoice_date)", "transaction_status", "stock_code", "customer_id", "country")),
    ("dim_date", ("date_key",)),
    ("dim_product", ("product_key",)),
    ("dim_customer", ("customer_key",)),
    ("dim_country", ("country_key",)),
    ("fact_sales", ("date_key", "product_key", "customer_key", "country_key")),
)

# Tables whose rows take on more columns once they are laid out.
DERIVED = {"analytics": analytics_layer}

# The audit stage that ends with each table, in order.
STAGE_ENDS = {"cleaned": STAGE_CLEANED, "analytics": STAGE_ANALYTICS, "fact_sales": STAGE_FACT}
STAGE_ORDER = (STAGE_CLEANED, STAGE_ANALYTICS, STAGE_FACT)


class RefreshStopped(RuntimeError):
    """Raised when a run is asked to stop after a given table (for restart drills)."""


@dataclass
class RunState:
    run_id: str
    base_audit_id: int
    tables: dict[str, str]


class WarehouseRefresh:
    """One warehouse target folder: its tables, manifest and audit log."""

    def __init__(
        self,
        spark: SparkSession,
        staging: DataFrame,
        target: str,
        earlier_log: DataFrame | None = None,
    ):
        self.spark = spark
        self.staging = staging
        self.target = target.rstrip("/")
        self.earlier_log = earlier_log
        self.manifest_path = f"{self.target}/_manifest"
        self.log_path = f"{self.target}/audit_log"

    # -- records ---------------------------------------------------------------

    def _manifest(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.manifest_path, MANIFEST)

    def _record(self, run_id: str, item: str, location: str = "", value: int = 0) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        append_rows(self.spark, self.manifest_path, [(run_id, item, location, value, now)], MANIFEST)

    def audit_log(self) -> DataFrame:
        """Earlier entries plus every row this target's runs appended."""
        appended = read_if_exists(self.spark, self.log_path, AUDIT_LOG)
        parts = [p for p in (self.earlier_log, appended) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], AUDIT_LOG)
        log = parts[0].select(*AUDIT_LOG.fieldNames())
        for p in parts[1:]:
            log = log.unionByName(p.select(*AUDIT_LOG.fieldNames()))
        return log

    def _current_run(self) -> RunState:
        manifest = self._manifest()
        if manifest is not None:
            rows = manifest.collect()  # one row per table version: a few per run
            runs: dict[str, dict] = {}
            for r in sorted(rows, key=lambda r: r["recorded_at"]):
                run = runs.setdefault(r["run_id"], {"tables": {}, "finished": False, "base": 0, "at": r["recorded_at"]})
                if r["item"] == "start":
                    run["base"] = r["value"]
                elif r["item"] == "finished":
                    run["finished"] = True
                else:
                    run["tables"][r["item"]] = r["location"]
            open_runs = [(v["at"], k) for k, v in runs.items() if not v["finished"]]
            if open_runs:
                run_id = max(open_runs)[1]
                return RunState(run_id, runs[run_id]["base"], runs[run_id]["tables"])
        base = self.audit_log().agg(F.max("audit_id")).first()[0] or 0
        run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self._record(run_id, "start", value=int(base))
        return RunState(run_id, int(base), {})

    # -- stages ----------------------------------------------------------------

    def _read(self, state: RunState, table: str) -> DataFrame:
        return self.spark.read.parquet(state.tables[table])

    def _build(self, state: RunState, table: str) -> DataFrame:
        """The rows of a table, without the columns that ``DERIVED`` adds."""
        if table == "cleaned":
            return cleaned_layer(self.staging)
        if table == "analytics":
            return self._read(state, "cleaned").select(*CLEANED_COLUMNS)
        analytics = self._read(state, "analytics").select(*ANALYTICS_COLUMNS)
        builders = {
            "dim_date": dim_date,
            "dim_product": dim_product,
            "dim_customer": dim_customer,
            "dim_country": dim_country,
        }
        if table in builders:
            return builders[table](analytics)
        dims = Dimensions(
            date=self._read(state, "dim_date"),
            product=self._read(state, "dim_product"),
            customer=self._read(state, "dim_customer"),
            country=self._read(state, "dim_country"),
        )
        return fact_sales(analytics, dims)

    def _source_rows(self, state: RunState, table: str) -> int:
        if table == "cleaned":
            return self.staging.count()
        if table == "analytics":
            return self._read(state, "cleaned").count()
        return self._read(state, "analytics").count()

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) the refresh; return the audit rows of this run."""
        state = self._current_run()
        for table, layout in TABLES:
            if table not in state.tables:
                location = f"{self.target}/{table}/v={state.run_id}-{uuid.uuid4().hex[:8]}"
                write_clustered(self._build(state, table), location, layout, *filter(None, [DERIVED.get(table)]))
                self._record(state.run_id, table, location)
                state.tables[table] = location
            if table in STAGE_ENDS:
                step = STAGE_ENDS[table]
                audit_id = state.base_audit_id + 1 + STAGE_ORDER.index(step)
                source = self._source_rows(state, table)
                output = self._read(state, table).count()
                append_audit(self.spark, self.log_path, audit_id, step, source, output)
            if stop_after == table:
                raise RefreshStopped(f"stopped after {table}")
        self._record(state.run_id, "finished")
        return self.run_audit_rows(state)

    def run_audit_rows(self, state: RunState) -> DataFrame:
        ids = [state.base_audit_id + i for i in (1, 2, 3)]
        appended = read_if_exists(self.spark, self.log_path, AUDIT_LOG)
        return appended.where(F.col("audit_id").isin(ids))

    def tables(self) -> dict[str, DataFrame]:
        """The current version of every table of the last finished run."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        latest: dict[str, tuple] = {}
        for r in manifest.where(~F.col("item").isin("start", "finished")).collect():
            if r["item"] not in latest or r["recorded_at"] > latest[r["item"]][0]:
                latest[r["item"]] = (r["recorded_at"], r["location"])
        return {t: self.spark.read.parquet(loc) for t, (_, loc) in latest.items()}
