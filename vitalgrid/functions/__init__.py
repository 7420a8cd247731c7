"""Scalar column expressions; each returns a ``Column`` evaluated JVM-side."""

from vitalgrid.functions.expr import (
    band,
    classify,
    decimal_or_null,
    half_even,
    half_up_double,
    is_national_id,
    mask_sentinel,
    mean_of_present,
    parse_double,
    round_to_int,
    share_pct,
    split_label,
    zero_fill,
)
from vitalgrid.functions.aggregates import (
    exact_mean,
    rounded_mean,
    rounded_stat,
)

__all__ = [
    "band", "classify", "decimal_or_null", "half_even", "half_up_double", "is_national_id", "mask_sentinel",
    "mean_of_present", "parse_double", "round_to_int", "share_pct", "split_label", "zero_fill",
    "exact_mean", "rounded_mean", "rounded_stat",
]
