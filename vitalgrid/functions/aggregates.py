"""Aggregate expressions with exact decimal means and explicit rounding.

Spark's ``avg`` on decimals rounds its result to a limited scale before any
later ``round``; averaging in floating point drifts. These helpers compute the
mean from an exact sum and count so that rounding happens exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column) -> Column:
    """Exact mean of the non-NULL values as a high-scale decimal (unrounded);
    NULL when there is none. Use for ordering and for further arithmetic."""
    c = _col(c).cast(DecimalType(18, 6))
    return F.try_divide(F.sum(c), F.count(c))


def rounded_mean(
    c: str | Column, decimals: int = 2, value_decimals: int = 2, times: str | Column | None = None
) -> Column:
    """Mean of the non-NULL values rounded half away from zero, as a double.

    Values carry at most ``value_decimals`` decimals (fixed-scale inputs) and
    ``decimals >= value_decimals``. The mean is formed from an exact long sum
    of units of ``10**-decimals`` and rounded with integer arithmetic, so no
    intermediate rounding happens whatever the row count. With ``times``, each value
    counts that many times."""
    if decimals < value_decimals:
        raise ValueError("rounded_mean needs decimals >= value_decimals")
    c = _col(c)
    unit = 10**decimals
    units = F.round(c.cast(DecimalType(18, value_decimals)) * F.lit(unit)).cast("long")
    if times is None:
        units, n = F.sum(units), F.count(c)
    else:
        units, n = F.sum(units * _col(times)), F.coalesce(F.sum(F.when(c.isNotNull(), _col(times))), F.lit(0))
    den = n * F.lit(2)
    # round half away from zero of units / n == sign * floor((2|units| + n) / 2n)
    q = F.abs(units) * F.lit(2) + n
    floor_div = ((q - F.pmod(q, den)).cast(DecimalType(20, 0)) / den.cast(DecimalType(20, 0))).cast("long")
    signed = F.when(units >= 0, floor_div).otherwise(-floor_div)
    return F.when(n > 0, signed.cast("double") / F.lit(float(unit)))


def rounded_stat(c: Column, decimals: int = 2) -> Column:
    """Round an aggregate result half away from zero at ``decimals``, seeing
    it to 12 decimal places first; returns a double."""
    return F.round(c.try_cast(DecimalType(38, 12)), decimals).cast("double")
