"""Layer storage: clustered Parquet writes and versioned table folders.

A layer is never overwritten in place.  Each write goes to a fresh version
folder ``<root>/<table>/v=<version>``, and a table's current version is the
one named in the run manifest, which is appended only after the write has
committed.  A stopped write therefore leaves at most an unreferenced folder,
never a half-written current table.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def sortable_number(df: DataFrame, value: str) -> Column:
    """The SQL expression ``value`` as a number that sorts the same way, NULL last.

    Text is compared by its first eight bytes.
    """
    col, kind = F.expr(value), df.select(F.expr(value)).schema[0].dataType
    if isinstance(kind, T.NumericType):
        number = col.cast("double")
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        number = F.unix_micros(col.cast("timestamp")).cast("double")
    else:
        first = F.hex(F.substring(F.encode(col.cast("string"), "UTF-8"), 1, 8))
        number = F.conv(F.rpad(first, 16, "0"), 16, 10).cast("double")
    return F.coalesce(number, F.lit(math.inf))


def interleaved_rank(df: DataFrame, layout: Sequence[str], bits: int = 8) -> DataFrame:
    """``df`` with ``_place``, its position on a Z-shaped curve through all layout columns.

    Each column is cut at its quantiles, and the bits of the quantile numbers take
    turns.  Rows near each other on the curve are therefore near in every column, not
    just in the first.
    """
    bits = min(bits, 62 // len(layout))
    numbers, ranges = ([f"_{kind}_{i}" for i in range(len(layout))] for kind in ("number", "range"))
    df = df.withColumns({name: sortable_number(df, value) for name, value in zip(numbers, layout)})
    quantiles = df.approxQuantile(numbers, [i / 2**bits for i in range(1, 2**bits)], 0.001)
    # a frequent value fills several quantiles: it takes the number of the first
    cuts = [sorted(set(found) - {math.inf}) or [0.0] for found in quantiles]
    splits = [[-math.inf, *cut, math.inf] for cut in cuts]
    place = F.lit(0).cast("bigint")
    for i, (found, cut) in enumerate(zip(quantiles, cuts)):
        # what each range adds to the place is worked out here, so that a row needs one lookup per column
        first = [0, *(bisect_left(found, value) + 1 for value in cut)]
        turns = [bit * len(layout) + len(layout) - 1 - i for bit in range(bits)]
        spread = [sum((rank >> bit & 1) << turn for bit, turn in enumerate(turns)) for rank in first]
        place = place.bitwiseOR(F.get(F.lit(spread).cast("array<bigint>"), F.col(ranges[i]).cast("int")))
    ranged = Bucketizer(inputCols=numbers, outputCols=ranges, splitsArray=splits).transform(df)
    return ranged.withColumn("_place", place).drop(*numbers, *ranges)


def write_clustered(
    df: DataFrame, path: str, layout: Sequence[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Write ``df`` so that filters on any of the SQL expressions of ``layout`` read few files.

    Each file covers a narrow range of every layout column, so Parquet's minima and
    maxima prune whole files and row groups.  Rows at one place of the curve are
    ordered by the columns themselves and can span several files.  ``derive`` adds columns
    to rows that are in place already, which spares sorting and shuffling them.
    """
    order = [F.expr(c) for c in layout]
    if len(layout) > 1:
        df, order = interleaved_rank(df, layout), [F.col("_place"), *order]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    derive(placed.drop("_place")).write.mode("errorifexists").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path`` (with ``schema`` if given), or None if there is none."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def append_rows(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Append a few rows (a manifest or log entry) as one small file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


VERSIONS = "location string, recorded_at timestamp"


class VersionedTable:
    """A table replaced by writing a new version folder, never by deleting the old one.

    ``write`` puts the rows in a fresh folder and then records it; ``current``
    reads the most recently recorded version.  A write that stops part way is
    never recorded, so readers keep seeing the previous complete version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions_path = f"{self.root}/_versions"

    def write(self, df: DataFrame, fmt: str = "parquet", **options) -> str:
        location = f"{self.root}/v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").options(**options).format(fmt).save(location)
        append_rows(self.spark, self.versions_path, [(location, dt.datetime.now(dt.timezone.utc))], VERSIONS)
        return location

    def current_location(self) -> str | None:
        versions = read_if_exists(self.spark, self.versions_path, VERSIONS)
        if versions is None:
            return None
        row = versions.orderBy(F.desc("recorded_at")).first()
        return row["location"] if row else None

    def current(self) -> DataFrame:
        location = self.current_location()
        if location is None:
            raise FileNotFoundError(f"no version of {self.root} has been written")
        return self.spark.read.parquet(location)


GROUP_RECORDS = "load int, table string, location string, recorded_at timestamp"


class TableGroup:
    """Tables that belong together: written one by one, made current by a single record.

    ``store`` puts rows in a fresh folder that nobody else reads yet.  ``record`` names
    all folders stored since the last record in one appended file, so that other readers
    see either none or all of them.  After a stop before that, the writes are repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records_path = f"{self.root}/_records"
        self.stored: dict[str, str] = {}

    def store(self, name: str, rows: DataFrame, layout: Sequence[str] = ()) -> DataFrame:
        """Write a table, ordered by ``layout`` across and within its files, and read it back."""
        location = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if layout:
            rows = rows.repartitionByRange(*layout).sortWithinPartitions(*layout)
        rows.write.mode("errorifexists").parquet(location)
        self.stored[name] = location
        return self.spark.read.parquet(location)

    def record(self) -> None:
        """Make everything stored since the last record current."""
        now, load = dt.datetime.now(dt.timezone.utc), self.loads() + 1
        append_rows(self.spark, self.records_path, [(load, name, at, now) for name, at in self.stored.items()], GROUP_RECORDS)
        self.stored = {}

    def _recorded(self) -> list:
        """One row for each table of each load: as many as the loads, not the data."""
        records = read_if_exists(self.spark, self.records_path, GROUP_RECORDS)
        return [] if records is None else records.orderBy("load").collect()

    def loads(self) -> int:
        """Number of the last recorded load, 0 before the first."""
        return max((r["load"] for r in self._recorded()), default=0)

    def latest(self) -> dict[str, DataFrame]:
        """The tables of the last recorded load."""
        rows = self._recorded()
        return {r["table"]: self.spark.read.parquet(r["location"]) for r in rows if r["load"] == rows[-1]["load"]}

    def appended(self, name: str) -> DataFrame | None:
        """The rows of ``name`` from all recorded loads and, for their writer, the load under way."""
        locations = [r["location"] for r in self._recorded() if r["table"] == name]
        if name in self.stored:
            locations.append(self.stored[name])
        return self.spark.read.parquet(*locations) if locations else None
