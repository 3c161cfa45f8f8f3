"""Cleaning: staged lines to the cleaned layer.

The steps, in order:

1. ``normalize_text``   trim U+0020 spaces in the five text columns, blank -> NULL,
                        ``description`` -> ``product_description``.
2. ``deduplicate``      lines equal in the eight business columns (text folded,
                        NULL equal to NULL) are copies; keep the lowest load id.
3. ``classify_status``  Cancelled / Adjustment / Completed / Review, first match.
4. ``flag_quality``     nine-way data-quality flag, first match; drops nothing.

``cleaned_layer`` chains them.  Few lines have copies, so a first pass counts
64-bit hashes of the copy key and marks those that occur repeatedly in a bitmap of
bounded size, which every task gets.  A line whose hash isn't marked has no copy and
is never sorted or shuffled, however many lines there are; only the others are
compared by their values, with ``row_number() = 1`` over the copy key.
Spark plans that with a partial ``WindowGroupLimit`` before the exchange: every map
task already keeps one row per copy group, so even a copy group holding a
large share of all rows is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null, fold, smallest_spelling, starts_with_c
from tillroll.operators.keys import rank_within_groups
from tillroll.runtime import materialize_table
from tillroll.schemas import (
    BUSINESS_COLUMNS,
    CLEANED_BUSINESS_COLUMNS,
    CLEANED_COLUMNS,
    TEXT_COLUMNS,
)


def normalize_text(staging: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim spaces, make blanks NULL and rename description to product_description."""
    out = staging.withColumns({c: blank_to_null(c) for c in columns})
    if "description" in out.columns:
        out = out.withColumnRenamed("description", "product_description")
    return out


_TEXT_NAMES = frozenset(
    ("invoice_no", "stock_code", "product_description", "description", "customer_id", "country")
)


def copy_key(
    columns: Sequence[str] = CLEANED_BUSINESS_COLUMNS,
    case_sensitive: bool = False,
    normalize: bool = False,
) -> list[Column]:
    """Expressions whose equality defines a copy group.

    Text columns are folded (and, with ``normalize``, trimmed and blank-nulled
    first, for use on staged rows).  Windows, groupings and struct equality
    all treat NULL as equal to NULL, as the copy rule requires.
    """
    out = []
    for c in columns:
        if c in _TEXT_NAMES:
            value = blank_to_null(c) if normalize else F.col(c)
            out.append(fold(value, case_sensitive))
        else:
            out.append(F.col(c))
    return out


def copy_group(columns: Sequence[str] = CLEANED_BUSINESS_COLUMNS, normalize: bool = False) -> Column:
    """The copy key as one struct value, usable as a join or grouping key."""
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(copy_key(columns, normalize=normalize))])


# Marks are kept in words of 64 bits, WORDS_PER_ROW to a row; MAX_WORDS take 32 MB.
WORDS_PER_ROW, MAX_WORDS = 1024, 1 << 22


def marked_hashes(hashes: DataFrame, max_words: int = MAX_WORDS) -> tuple[DataFrame, int]:
    """A bitmap with a mark for every ``_hash`` of a stored table, and its number of words.

    There is about one word for each hash, so that a hash without a mark of its own
    rarely meets that of another.  Past ``max_words`` this happens more often.
    """
    words = WORDS_PER_ROW
    while words < min(hashes.count(), max_words):
        words *= 2
    word, bit = _place_of_hash(words)
    marks = hashes.select(word.alias("_word"), F.expr(f"shiftleft(1L, {bit})").alias("_bits"))
    empty = hashes.sparkSession.range(words).select(F.col("id").alias("_word"), F.lit(0).cast("bigint").alias("_bits"))
    filled = marks.union(empty).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    in_order = F.array_sort(F.collect_list(F.struct("_word", "_bits")))
    rows = filled.groupBy(_row_of_word(F.col("_word")).alias("_row")).agg(in_order["_bits"].alias("_marks"))
    return materialize_table(rows, "repeated-hashes"), words


def _place_of_hash(words: int) -> tuple[Column, str]:
    """The word of the bitmap that holds the mark of ``_hash``, and the SQL expression of its bit.

    ``words`` is a power of two.  Shifts and masks of a hash are never NULL, unlike
    quotients; a key that can be NULL makes Spark hash every line again to test it.
    """
    return F.shiftright("_hash", 6).bitwiseAND(F.lit(words - 1)), "cast(_hash & 63 as int)"


def _row_of_word(word: Column) -> Column:
    return F.shiftright(word, WORDS_PER_ROW.bit_length() - 1)


def split_by_copies(df: DataFrame, key: Sequence[Column], *others: DataFrame) -> list[DataFrame]:
    """Rows of ``df`` that surely have no copy, the rest of them, and rows of ``others`` that may be copies.

    The last two hold all rows that share a hash of ``key`` with another row of any of
    the tables, and few others.  They must still be compared by value.
    """
    hashed = [table.withColumn("_hash", F.xxhash64(*key)) for table in (df, *others)]
    hashes = reduce(DataFrame.union, [table.select("_hash") for table in hashed])
    counts = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize_table(counts.where("_rows > 1").select("_hash"), "repeated-hashes")
    marks, words = marked_hashes(repeated)
    word, bit = _place_of_hash(words)
    place = _row_of_word(word)
    mark = F.expr(f"getbit(get(_marks, cast(_word % {WORDS_PER_ROW} as int)), {bit})")

    def rows(table: DataFrame, marked: int) -> DataFrame:
        placed = table.withColumns({"_word": word, "_row": place}).join(F.broadcast(marks), "_row")
        return placed.where(mark == marked).select(*[c for c in table.columns if c != "_hash"])

    return [rows(hashed[0], 0), *(rows(table, 1) for table in hashed)]


def first_of_copies(df: DataFrame, key: Sequence[Column], order_by: str = "staging_id") -> DataFrame:
    """The row with the lowest ``order_by`` of each group of rows equal in ``key``."""
    window = Window.partitionBy(*key).orderBy(F.col(order_by))
    ranked = df.withColumn("_copy_rank", F.row_number().over(window))
    return ranked.filter(F.col("_copy_rank") == 1).drop("_copy_rank")


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = CLEANED_BUSINESS_COLUMNS,
    order_by: str = "staging_id",
    case_sensitive: bool = False,
) -> DataFrame:
    """Keep, per copy group, the row with the lowest ``order_by``, in its own spelling."""
    key = copy_key(keys, case_sensitive=case_sensitive)
    single, shared = split_by_copies(df, key)
    return single.union(first_of_copies(shared, key, order_by))


def transaction_status(
    invoice_no: str = "invoice_no", quantity: str = "quantity", unit_price: str = "unit_price"
) -> Column:
    """First match wins; a NULL comparison does not match and falls through."""
    return (
        F.when(starts_with_c(invoice_no), "Cancelled")
        .when(F.col(quantity) < 0, "Adjustment")
        .when((F.col(quantity) > 0) & (F.col(unit_price) > 0), "Completed")
        .otherwise("Review")
    )


def quality_flag() -> Column:
    """First match wins; NULL quantity, price or date raise no flag."""
    return (
        F.when(F.col("invoice_no").isNull(), "Missing Invoice Number")
        .when(F.col("stock_code").isNull(), "Missing Stock Code")
        .when(F.col("product_description").isNull(), "Missing Description")
        .when(F.col("customer_id").isNull(), "Missing Customer ID")
        .when(F.col("country").isNull(), "Missing Country")
        .when(F.col("unit_price") < 0, "Negative Unit Price")
        .when(F.col("unit_price") == 0, "Zero Unit Price")
        .when(F.col("quantity") == 0, "Zero Quantity")
        .otherwise("Valid")
    )


def classify_status(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_status", transaction_status())


def flag_quality(df: DataFrame) -> DataFrame:
    return df.withColumn("data_quality_flag", quality_flag())


def classify(normalized: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Status, flag and lineage columns of the cleaned layer, in layer order.

    ``extra`` columns are carried through after the layer's own.
    """
    return normalized.select(
        F.col("staging_id").alias("cleaned_id"),
        F.col("staging_id").alias("source_staging_id"),
        *CLEANED_BUSINESS_COLUMNS,
        transaction_status().alias("transaction_status"),
        quality_flag().alias("data_quality_flag"),
        F.current_timestamp().alias("cleaned_at"),
        *extra,
    )


def cleaned_layer(staging: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Staged lines -> cleaned layer (one row per kept line, ids from staging)."""
    normalized = normalize_text(staging)
    kept = deduplicate(normalized, case_sensitive=case_sensitive)
    return classify(kept).select(*CLEANED_COLUMNS)


def duplicate_surplus(staging: DataFrame) -> DataFrame:
    """Every staged line that cleaning drops as a copy, with the line kept instead.

    Copy groups are found with a hash aggregate (partial aggregation makes a
    hot group cheap); only lines of groups with two or more members are then
    ranked, with the skew-safe ``rank_within_groups``.
    """
    keyed = staging.withColumn("_grp", copy_group(BUSINESS_COLUMNS, normalize=True))
    groups = (
        keyed.groupBy("_grp")
        .agg(F.min("staging_id").alias("kept_line_id"), F.count(F.lit(1)).alias("_members"))
        .filter(F.col("_members") > 1)
        .drop("_members")
    )
    members = keyed.join(groups, "_grp")
    ranked = rank_within_groups(members, ["_grp"], "staging_id", "duplicate_rank")
    return ranked.filter(F.col("duplicate_rank") > 1).select(
        F.col("staging_id").alias("line_id"),
        "kept_line_id",
        "duplicate_rank",
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    )


def residual_duplicates(cleaned: DataFrame) -> DataFrame:
    """Copy groups that survive cleaning: their values and row count (should be empty)."""
    keys = [k.alias(f"_k{i}") for i, k in enumerate(copy_key())]
    _, shared = split_by_copies(cleaned, copy_key())
    grouped = shared.groupBy(*keys).agg(
        *[smallest_spelling(c).alias(c) for c in CLEANED_BUSINESS_COLUMNS if c in _TEXT_NAMES],
        F.count(F.lit(1)).alias("row_count"),
    )
    out = [
        F.col(c) if c in _TEXT_NAMES else F.col(f"_k{i}").alias(c)
        for i, c in enumerate(CLEANED_BUSINESS_COLUMNS)
    ]
    return grouped.where(F.col("row_count") > 1).select(*out, "row_count")
