"""Row-level expressions used by the cleaning and staging steps.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitalgrid.domain import NATIONAL_ID_PATTERN, SENTINEL_FLOOR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: str | Column) -> Column:
    """Text to double: surrounding spaces are ignored, anything that is not a
    number (empty text, '**', 'NaN') becomes NULL; '12345.0' reads as 12345."""
    d = F.trim(_col(c).cast("string")).try_cast("double")
    return F.when(~F.isnan(d), d)


def zero_fill(c: str | Column, width: int) -> Column:
    """Left-pad with zeros up to ``width``; longer text is never truncated."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def is_national_id(c: str | Column) -> Column:
    """True for the national aggregate's location id: zeros then '59'."""
    return _col(c).rlike(NATIONAL_ID_PATTERN)


def mask_sentinel(c: str | Column, floor: float = SENTINEL_FLOOR) -> Column:
    """Parse a census value; suppression sentinels below ``floor`` become NULL."""
    d = parse_double(c)
    return F.when(d >= F.lit(floor), d)


def share_pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den rounded half to even at 2 decimals on the double value;
    NULL when either side is NULL or the denominator is 0."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)
    return half_even(ratio, 2)


def half_even(c: str | Column, decimals: int) -> Column:
    """Round a double half to even on the scaled binary value, as numpy does."""
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def decimal_or_null(c: str | Column, precision: int, scale: int) -> Column:
    """Cast to a fixed-scale decimal, rounding half away from zero; values that
    do not fit the precision become NULL."""
    return _col(c).try_cast(DecimalType(precision, scale))


def round_to_int(c: str | Column) -> Column:
    """Round half away from zero to an int; NULL when out of the int range."""
    return F.round(_col(c).cast("double"), 0).try_cast("int")


def half_up_double(c: str | Column, decimals: int) -> Column:
    """Round a number half away from zero at ``decimals`` and return a double.

    Doubles go through ``decimal(38,12)`` first so that the rounding sees the
    value to 12 decimal places, not its binary expansion."""
    c = _col(c)
    return F.round(c.try_cast(DecimalType(38, 12)), decimals).cast("double")


def split_label(c: str | Column, part: int, sep: str = ", ") -> Column:
    """The ``part``-th (1-based) piece of a label split on ``sep``; '' if absent."""
    return F.split_part(_col(c), F.lit(sep), F.lit(part))


def band(c: str | Column, bounds: Sequence[tuple[float, str]], last: str) -> Column:
    """Label by the first ``value < bound``; values past every bound and NULL
    fall to ``last``."""
    c = _col(c)
    expr = None
    for bound, label in bounds:
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def classify(rules: Sequence[tuple[str, float, str]], default: str) -> Column:
    """Label by the first rule ``column >= threshold`` that holds, else ``default``."""
    expr = None
    for column, threshold, label in rules:
        cond = F.col(column) >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def mean_of_present(cols: Sequence[str | Column]) -> Column:
    """Row mean of the non-NULL inputs as a double; NULL when all are NULL."""
    cols = [_col(c).cast("double") for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(present > 0, total / present)
