"""Scalar column functions on edge cases."""

from decimal import Decimal

from pyspark.sql import functions as F
from vitalgrid.functions import (
    decimal_or_null,
    is_national_id,
    mask_sentinel,
    parse_double,
    round_to_int,
    share_pct,
    split_label,
    zero_fill,
)
from vitalgrid.functions.ratios import percent_half_up


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_text_helpers(spark):
    got = _one(spark, zero_fill("s", 5), [("1001",), ("01001",), ("123456",), (None,)], "s string")
    assert got == ["01001", "01001", "123456", None]
    got = _one(spark, is_national_id("s"), [("59",), ("00059",), ("000000059",), ("01059",), ("590",)], "s string")
    assert got == [True, True, True, False, False]
    got = _one(spark, split_label("s", 2), [("A County, B",), ("A County",), ("A, B, District 2",)], "s string")
    assert got == ["B", "", "B"]


def test_number_helpers(spark):
    rows = [(" 12.3 ",), ("**",), ("",), ("12345.0",), ("NaN",), (None,), ("-666666666",)]
    assert _one(spark, parse_double("s"), rows, "s string") == [12.3, None, None, 12345.0, None, None, -666666666.0]
    assert _one(spark, mask_sentinel("s"), rows, "s string")[-1] is None
    got = _one(spark, decimal_or_null("d", 6, 2), [(2.675,), (12345.678,), (-0.005,)], "d double")
    assert got == [Decimal("2.68"), None, Decimal("-0.01")]
    assert _one(spark, round_to_int("d"), [(2.5,), (-2.5,), (1e12,)], "d double") == [3, -3, None]


def test_shares_and_ratios(spark):
    # 1.015 % is below 1.015 in binary, so half-to-even on the double gives 1.01
    got = _one(spark, share_pct("n", "d"), [(203.0, 20000.0), (1.0, 0.0), (None, 5.0)], "n double, d double")
    assert got == [1.01, None, None]
    got = _one(spark, percent_half_up(F.col("p"), F.col("w")), [(1, 8), (0, 0), (7, 7)], "p long, w long")
    assert got == [12.5, None, 100.0]
