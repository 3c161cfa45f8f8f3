"""Text rules: trimming, blanks, case folding.

Cleaning trims only U+0020 spaces (tabs and other blanks stay) and turns the
empty result into NULL.  From cleaning onward text keys are compared ignoring
letter case by upper-casing them; accents are kept, so 'É' and 'E' differ.
Rows keep their own spelling, and a group of spellings shows its smallest one
in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnLike) -> Column:
    """Trim U+0020 spaces on both sides; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def empty_to_null(c: ColumnLike) -> Column:
    """Turn exactly '' into NULL and leave everything else as it is."""
    return F.nullif(_col(c), F.lit(""))


def fold(c: ColumnLike, case_sensitive: bool = False) -> Column:
    """The comparison key of a text value: upper-cased unless case matters."""
    return _col(c) if case_sensitive else F.upper(_col(c))


def smallest_spelling(c: ColumnLike) -> Column:
    """Aggregate: the smallest spelling of a case-folded group."""
    return F.min(_col(c))


def starts_with_c(c: ColumnLike) -> Column:
    """True when the invoice number starts with 'C' or 'c'; NULL stays NULL."""
    return F.upper(F.substring(_col(c), 1, 1)) == F.lit("C")
