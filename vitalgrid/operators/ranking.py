"""Percentile ranks within groups, computed without a per-group window.

A window ``percent_rank() OVER (PARTITION BY measure ...)`` sends every row
of a group to one task; with a few dozen measures, or one state holding a
large share of the rows, that serialises most of the work. A percentile rank
only depends on how many rows of the group hold a smaller value, so it is
computed from a table of counts per (group, value): the value domain of a
fixed-scale prevalence is small, so that table is small whatever the row
count. It is aggregated with map-side combining, ranked, and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitalgrid.operators.materialize import join_lookup, store

_VKEY = "_rank_value"
_VNULL = "_rank_value_is_null"


def _percent_tenths(below, n):
    """100 x below / (n - 1) in tenths, rounded half away from zero, exactly:
    floor((2000 below + (n - 1)) / (2 (n - 1))); 0 when n = 1."""
    num = F.lit(2000) * below + (n - 1)
    den = (n - 1) * 2
    tenths = ((num - F.pmod(num, den)).cast(DecimalType(20, 0)) / den.cast(DecimalType(20, 0))).cast("long")
    return F.when(n > 1, tenths).otherwise(F.lit(0))


def rank_table(counts: DataFrame, by: Sequence[str], value: str, count_col: str, out: str) -> DataFrame:
    """From counts per (by, value), the percentile rank of each value:
    100 x (rank - 1) / (n - 1) to one decimal, ascending, NULL values last and
    tied with each other (rank with gaps)."""
    ordered = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    below = F.coalesce(F.sum(count_col).over(before), F.lit(0)).cast("long")
    n = F.sum(count_col).over(whole).cast("long")
    pct = (_percent_tenths(below, n).cast(DecimalType(20, 0)) / F.lit(10)).cast(DecimalType(4, 1))
    return counts.select(*by, value, pct.alias(out))


def with_percent_ranks(df: DataFrame, value: str, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one percentile-rank column per entry of ``levels`` (output name ->
    grouping columns), ranking ``value`` within each group over all rows of
    ``df`` (rows with NULL values included and ranked last).

    All levels are derived from a single count table at the finest grouping,
    so the input is aggregated once."""
    finest: list[str] = []
    for cols in levels.values():
        for c in cols:
            if c not in finest:
                finest.append(c)
    keyed = df.withColumn(_VNULL, F.col(value).isNull()).withColumn(
        _VKEY, F.coalesce(F.col(value), F.lit(0).cast(df.schema[value].dataType))
    )
    counts = keyed.groupBy(*finest, _VNULL, _VKEY).agg(F.count(F.lit(1)).alias("_n"))
    counts = store(counts.withColumn(value, F.when(~F.col(_VNULL), F.col(_VKEY))))
    lookup = counts.select(*finest, _VNULL, _VKEY, value)
    for out, cols in levels.items():
        level_counts = counts.groupBy(*cols, value).agg(F.sum("_n").alias("_n"))
        ranks = rank_table(level_counts, cols, value, "_n", out)
        cond = [lookup[c] == ranks[c] for c in cols] + [lookup[value].eqNullSafe(ranks[value])]
        lookup = lookup.join(ranks, cond, "left").select(lookup["*"], ranks[out])
    lookup = lookup.drop(value)
    joined = join_lookup(keyed, lookup, [*finest, _VNULL, _VKEY], "left")
    return joined.drop(_VNULL, _VKEY)
