"""Numeric expressions.

Shares and percent changes are computed in doubles and then rounded the way a SQL
``NUMERIC`` cast followed by ``ROUND(x, 2)`` rounds them: the double is first reduced to
15 significant digits, and that decimal is rounded half away from zero. Rounding the raw
double directly gives a different answer whenever its binary value sits just below a
half (``23 / 160 * 100`` is 14.374999999999998 and must round to 14.38).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column, as_double: bool = True) -> Column:
    """Round a double to 15 significant digits, then half away from zero to 2 decimals.

    From 1e15 on, 15 digits leave no decimals to round, so the value with these digits is
    returned. NULL, NaN and infinities give NULL, and so do decimals of 1e20 or more.
    """
    as_decimal = F.format_string("%.14e", x).try_cast("decimal(38,18)")
    rounded = F.round(as_decimal, 2)
    large = (F.abs(x) >= 1e15) & (F.abs(x) < float("inf"))
    return F.when(large, F.format_string("%.14e", x).cast("double")).otherwise(rounded.cast("double")) if as_double else rounded


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``round2(num / den * 100)``, NULL for a zero or NULL divisor."""
    return round2(safe_ratio(num, den) * F.lit(100.0))


def rounded_difference(a: Column, b: Column) -> Column:
    """``a - b`` for two values already rounded to 2 decimals, exact in decimal, as a double."""
    return (a.cast("decimal(38,2)") - b.cast("decimal(38,2)")).cast("double")
