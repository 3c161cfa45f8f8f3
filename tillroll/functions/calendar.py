"""Calendar attributes of an invoice time.

Month and day names are the full English names ('January', 'Sunday');
Spark's ``monthname``/``dayname`` give abbreviations, and formatting every time
anew is slow, so names are looked up by number.  The week is the ISO-8601 week, which sits beside the calendar year
(2023-01-01 is year 2023, week 52).  Day of week runs Sunday 1 to Saturday 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import ColumnLike, _col


MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
DAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def month_name(ts: ColumnLike) -> Column:
    return F.get(F.lit(list(MONTHS)), F.month(_col(ts)) - 1)


def day_name(ts: ColumnLike) -> Column:
    return F.get(F.lit(list(DAYS)), F.dayofweek(_col(ts)) - 1)


def is_weekend(ts: ColumnLike) -> Column:
    """1 on Saturday or Sunday, else 0 (also 0 for NULL), as tinyint."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), 1).otherwise(0).cast("tinyint")


def date_key(d: ColumnLike) -> Column:
    """The day as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(ts: ColumnLike, prefix: str = "sales_") -> dict[str, Column]:
    """The ten calendar fields of the analytics layer, NULL for a NULL time."""
    ts = _col(ts)
    return {
        "invoice_date_only": F.to_date(ts),
        f"{prefix}year": F.year(ts).cast("smallint"),
        f"{prefix}quarter": F.quarter(ts).cast("tinyint"),
        f"{prefix}month": F.month(ts).cast("tinyint"),
        f"{prefix}month_name": month_name(ts),
        f"{prefix}week": F.weekofyear(ts).cast("tinyint"),
        f"{prefix}day": F.dayofmonth(ts).cast("tinyint"),
        f"{prefix}day_name": day_name(ts),
        f"{prefix}hour": F.hour(ts).cast("tinyint"),
        "is_weekend": is_weekend(ts),
    }
