"""Exact rounded ratios of non-negative integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs; NULL when ``b`` is 0."""
    whole = (a - F.pmod(a, b)).cast(DecimalType(38, 0))
    return F.try_divide(whole, b.cast(DecimalType(38, 0))).cast("long")


def percent_half_up(part: Column, whole: Column, decimals: int = 2) -> Column:
    """100 x part / whole for non-negative integers, rounded half away from
    zero at ``decimals`` with integer arithmetic, as a double; NULL when either
    is NULL or ``whole`` is 0."""
    unit = 10**decimals
    part = part.cast("long")
    whole = whole.cast("long")
    num = part * F.lit(2 * 100 * unit) + whole
    den = whole * F.lit(2)
    return F.when(whole != 0, floor_div(num, den).cast("double") / F.lit(float(unit)))


def rounded_ratio(num: Column, den: Column, decimals: int) -> Column:
    """``num / den`` for whole decimals, ``den`` not negative, rounded half away from
    zero at ``decimals`` with integer arithmetic, as a double; NULL when ``den`` is 0."""
    unit = 10**decimals
    doubled = F.abs(num).cast(DecimalType(34, 0)) * F.lit(2 * unit) + den
    size = floor_div(doubled.cast(DecimalType(38, 0)), (den * 2).cast(DecimalType(38, 0))).cast("double") / F.lit(float(unit))
    return F.when(den != 0, F.when((num < 0) & (size > 0), -size).otherwise(size))
