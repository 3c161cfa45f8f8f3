"""Exact money arithmetic and rounded ratios.

Money stays in decimals end to end: a line value is quantity times unit price
as ``decimal(18,4)``, sums are exact, and reports round to 2 places with
halves away from zero (Spark's decimal ``round``) only after summing.
Percentages are computed as exact decimal quotients, then rounded, so a
ratio that lands on a half is rounded the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import ColumnLike, _col

MONEY_TYPE = "decimal(18,4)"
REPORT_MONEY_TYPE = "decimal(38,2)"


def line_value(quantity: ColumnLike, unit_price: ColumnLike) -> Column:
    """quantity * unit_price as decimal(18,4); NULL when either side is NULL."""
    product = _col(quantity).cast("decimal(10,0)") * _col(unit_price)
    return product.cast(MONEY_TYPE)


def round_money(c: ColumnLike) -> Column:
    """Round an exact sum to 2 places, halves away from zero, as decimal(38,2)."""
    return F.round(_col(c), 2).cast(REPORT_MONEY_TYPE)


def _exact_div(num: Column, den: Column) -> Column:
    """Integer floor division of non-negative decimal(38,0) values, exactly."""
    return ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")


def percent(part: ColumnLike, whole: ColumnLike, half_even: bool = False) -> Column:
    """100 * part / whole rounded to 2 places, as a double; NULL when whole is 0.

    For non-negative counts.  Rounding is done in exact integer arithmetic on
    the value in hundredths of a percent, so a ratio that lands on a half is
    rounded the same way however large the counts are: halves away from zero
    by default, halves to even with ``half_even``.
    """
    a = _col(part).cast("decimal(38,0)")
    b = F.nullif(_col(whole).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    if half_even:
        scaled = a * F.lit(10000)
        q = _exact_div(scaled, b)
        r2 = F.pmod(scaled, b) * 2
        bump = F.when(r2 > b, 1).when((r2 == b) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
        hundredths = q + bump
    else:
        hundredths = _exact_div(a * F.lit(20000) + b, b * 2)
    return (hundredths.cast("double") / F.lit(100.0)).alias("percent")


def signed_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole for exact money of either sign, rounded once (halves away from zero)."""
    units = lambda money: F.abs(money) * F.lit(10_000)
    return percent(units(part), units(whole)) * F.signum(part) * F.signum(whole)
