"""Column expressions shared by every layer.

All helpers return ``pyspark.sql.Column`` built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

from tillroll.functions.calendar import (
    date_key,
    day_name,
    is_weekend,
    month_name,
)
from tillroll.functions.money import (
    line_value,
    percent,
    round_money,
)
from tillroll.functions.text import (
    blank_to_null,
    empty_to_null,
    fold,
    smallest_spelling,
    starts_with_c,
)

__all__ = [
    "blank_to_null",
    "date_key",
    "day_name",
    "empty_to_null",
    "fold",
    "is_weekend",
    "line_value",
    "month_name",
    "percent",
    "round_money",
    "smallest_spelling",
    "starts_with_c",
]
