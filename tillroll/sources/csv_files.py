"""CSV exports of invoice lines: the staging loader and the profiling export.

Staging files hold the eight business columns after a header line, fields
separated by commas and double-quoted when they contain a comma, a quote or
outer blanks, with ``""`` for a literal quote.  Files may end lines with LF
or CRLF; the line reader takes CR as part of the line ending.  Every file is
read with an explicit all-text schema and typed in a projection, so a value
that does not parse exactly becomes NULL instead of failing the load.

Load ids follow (file path, position in file).  Text files have no row index, so
the position is recovered from the file split's start and the read order inside
the split, and the lines are written out at once so that positions are never
recomputed from a different split layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import empty_to_null
from tillroll.operators.keys import dense_keys
from tillroll.runtime import materialize
from tillroll.schemas import BUSINESS_COLUMNS
from tillroll.sources.storage import VersionedTable

TEXT_SCHEMA = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)

# Options that keep every byte of a field: no trimming, doubled quotes as escapes.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}

_INT = r"^[+-]?0*[0-9]{1,10}\z"
_PRICE = r"^[+-]?0*[0-9]{1,8}(\.[0-9]{1,4}0*)?\z"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(_INT), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    return F.when(text.rlike(_PRICE), text.try_cast("decimal(12,4)"))


def parse_timestamp(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss as a wall-clock time; an impossible date is NULL."""
    parts = [F.regexp_extract(text, _DATE, i).try_cast("int") for i in range(1, 7)]
    valid = text.rlike(_DATE)
    return F.when(valid, F.try_make_timestamp_ntz(*parts))


def read_staging_text(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """All data lines of the files under ``folder`` whose name fits ``pattern``, fields as text, with their position.

    Files are read as lines, so that blank ones count too; the first line of
    each file is its header.  A final carriage return belongs to the line ending.
    """
    lines = materialize(
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.regexp_replace("value", r"\r\z", "").alias("value"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_read_pos"),
        )
    )
    place = F.struct("_block", "_read_pos")
    headers = lines.groupBy("_file").agg(F.min(place).alias("_header"))
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "multiLine", "encoding")}
    fields = F.from_csv("value", F.lit(TEXT_SCHEMA), options)
    data = lines.join(headers, "_file").where(place != F.col("_header"))
    return data.select(fields.alias("_fields"), "_file", "_block", "_read_pos").select(
        "_fields.*", "_file", "_block", "_read_pos"
    )


def type_staging(text: DataFrame) -> DataFrame:
    typed = {
        "quantity": parse_int(F.col("quantity")),
        "invoice_date": parse_timestamp(F.col("invoice_date")),
        "unit_price": parse_price(F.col("unit_price")),
    }
    return text.select(
        "staging_id",
        *[
            (typed[c] if c in typed else empty_to_null(c)).alias(c)
            for c in BUSINESS_COLUMNS
        ],
        F.current_timestamp().alias("imported_at"),
    )


def load_staging_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Typed staging rows of a folder of CSV exports, numbered 1, 2, ... in file order."""
    numbered = dense_keys(read_staging_text(spark, folder, pattern), ["_file", "_block", "_read_pos"], "staging_id")
    return type_staging(numbered)


def load_staging_files(spark: SparkSession, folder: str, target: str, pattern: str = "*.csv") -> DataFrame:
    """Load ``folder`` into the staging table at ``target`` (a new version) and read it back."""
    table = VersionedTable(spark, target)
    table.write(load_staging_csv(spark, folder, pattern))
    return table.current()


def write_staging_csv(raw: DataFrame, path: str) -> None:
    """Export raw lines as UTF-8 CSV with a header; NULL as an empty field."""
    raw.select(*BUSINESS_COLUMNS).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    # an exported description may hold line breaks
    return spark.read.schema(TEXT_SCHEMA).options(**CSV_READ_OPTIONS | {"multiLine": "true"}).csv(path)


def write_quality_report(report: DataFrame, path: str) -> None:
    """The report as one metric,value CSV file (it always has fourteen rows)."""
    report.coalesce(1).write.mode("errorifexists").options(header="true").csv(path)


def csv_round_trip(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Original and exported row counts side by side, and the export's columns."""
    exported = read_staging_csv(spark, path)
    original = raw.agg(F.count(F.lit(1)).alias("original_rows"))
    back = exported.agg(F.count(F.lit(1)).alias("exported_rows"))
    return original.crossJoin(back).select(
        "original_rows",
        "exported_rows",
        (F.col("original_rows") == F.col("exported_rows")).alias("same_row_count"),
        F.lit(",".join(exported.columns)).alias("columns"),
    )

