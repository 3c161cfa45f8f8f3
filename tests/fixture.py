"""A hand-made staging table that reaches every status, flag and dimension rule.

All rows are made up for the tests.  Quotes in comments show padding; dates
are in 2021, so 2021-01-02 falls in ISO week 53 of the previous ISO year.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import STAGING


def _ts(month: int, day: int, hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2021, month, day, hour, minute)


LOADED = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)

ROWS = [
    # id, invoice, stock, description, qty, date, price, customer, country
    (1, "1001", "10A", "MUG", 6, _ts(1, 2, 9, 15), "2.5", "7", "France"),
    (2, " 1001", "10A", "MUG ", 6, _ts(1, 2, 9, 15), "2.5", "7", "France"),  # row 1 once trimmed
    (3, "1001", "10a", "mug", 6, _ts(1, 2, 9, 15), "2.5", "7", "France"),  # row 1 once folded
    (4, "1002", "10a", "MUG", 3, _ts(1, 4, 10, 0), "0.335", "", "Spain"),
    (5, "1002", "10a", "MUG", 3, _ts(1, 4, 10, 0), "0.335", "", "Spain"),  # row 4, NULL in key
    (6, "C1003", "10A", "MUG", -2, _ts(1, 5, 11, 0), "2.5", "7", "France"),
    (7, "c1004", "20", "LAMP", 1, _ts(2, 1, 12, 0), "4", "8", "Spain"),  # cancelled, net +4
    (8, "1005", "20", "", -5, _ts(2, 2, 13, 0), "1", "", "Spain"),
    (9, "", "30", "VASE", -1, _ts(2, 3, 14, 0), "3", "8", "Spain"),
    (10, "1006", "", "BOWL", 10, _ts(4, 4, 15, 0), "3", "9", "France"),
    (11, "1007", "30", "VASE", 2, _ts(4, 5, 16, 0), "5", "9", ""),
    (12, "1008", "30", "URN", 1, _ts(4, 6, 9, 0), "-9", "9", "France"),
    (13, "1009", "30", "URN", 4, _ts(4, 6, 10, 0), "0", "9", "France"),
    (14, "1010", "40", "TRAY", 0, _ts(4, 7, 11, 0), "2", "9", "France"),
    (15, "1011", "40", "TRAY", 1, None, "2", "9", "France"),  # undated: not in the fact
]

EXPECTED = {
    1: ("Completed", "Valid"),
    4: ("Completed", "Missing Customer ID"),
    6: ("Cancelled", "Valid"),
    7: ("Cancelled", "Valid"),
    8: ("Adjustment", "Missing Description"),
    9: ("Adjustment", "Missing Invoice Number"),
    10: ("Completed", "Missing Stock Code"),
    11: ("Completed", "Missing Country"),
    12: ("Review", "Negative Unit Price"),
    13: ("Review", "Zero Unit Price"),
    14: ("Review", "Zero Quantity"),
    15: ("Completed", "Valid"),
}


def staging(spark: SparkSession) -> DataFrame:
    rows = [(*r[:6], Decimal(r[6]), r[7], r[8], LOADED) for r in ROWS]
    return spark.createDataFrame(rows, STAGING)
