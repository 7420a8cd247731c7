"""One summary table of the fact for every level that dashboards drill down to."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.aggregates import rounded_stat
from vitalgrid.functions.ratios import rounded_ratio
from vitalgrid.plans.analyses import with_demographics

#: Dimensions of the summary; every subset of them is a level.
DIMENSIONS = ["state_abbr", "income_quartile", "population_size_category"]
LEVELS = [list(level) for size in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, size)]


def _grouping_id(level: list[str]) -> int:
    """What ``grouping_id()`` gives for a level: a bit for each dimension left out, the first one highest."""
    return sum(1 << place for place, name in enumerate(reversed(DIMENSIONS)) if name not in level)


def _by_level(values: list[Column]) -> Column:
    """The value of the level that a row belongs to, out of one for each level."""
    choices = zip(LEVELS[1:], values[1:])
    return reduce(lambda rest, choice: F.when(F.col("_level") == _grouping_id(choice[0]), choice[1]).otherwise(rest),
                  choices, values[0])


def _same(level: list[str]) -> Callable[[Column], Column]:
    """Whether another row of the county belongs to the same group of ``level`` as this one."""
    return lambda other: reduce(lambda all_so_far, name: all_so_far & other[name].eqNullSafe(F.col(name)), level, F.lit(True))


def build_summary_cube(fact: DataFrame) -> DataFrame:
    """Statistics of every measure for the nation, each dimension and all their combinations.

    The rows of a county are brought together once. There, one row for each group
    that the county belongs to is marked, so counties are counted by adding up marks,
    and every level comes from the same aggregation, which combines before it shuffles.
    Values are whole hundredths, so sums, means and deviations are exact until they are
    rounded to two decimals."""
    value = (F.col("prevalence_pct") * 100).cast("decimal(12,0)")
    weight = F.when(value.isNotNull(), F.col("population_18_plus")).cast("decimal(12,0)")
    county = ["measure_id", "county_fips"]
    rows = with_demographics(fact).repartition(*county).groupBy(*county, *DIMENSIONS).agg(
        F.count(value).alias("n"),
        F.sum(value).alias("s"),
        F.sum(value * value).cast("decimal(26,0)").alias("ss"),
        F.min("prevalence_pct").alias("low"),
        F.max("prevalence_pct").alias("high"),
        F.sum(weight).alias("w"),
        F.sum(value * weight).cast("decimal(26,0)").alias("ws"),
    )
    # A county has one row for each state, quartile and tier it was delivered with, mostly a single one.
    before = Window.partitionBy(*county).orderBy(*DIMENSIONS).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.collect_list(F.struct(*DIMENSIONS)).over(before))
    marks = {f"c{i}": (~F.exists("_before", _same(level))).cast("int") for i, level in enumerate(LEVELS)}
    cube = rows.withColumns(marks).groupingSets(
        [["measure_id", *level] for level in LEVELS], "measure_id", *DIMENSIONS
    ).agg(
        F.grouping_id().alias("_level"),
        *[F.sum(mark).alias(mark) for mark in marks],
        F.sum("n").alias("n"),
        *[F.sum(name).cast("decimal(38,0)").alias(name) for name in ("s", "ss", "w", "ws")],
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    n = F.col("n").cast("decimal(12,0)")
    s = F.col("s").cast("decimal(19,0)")
    spread = (n * F.col("ss").cast("decimal(25,0)") - s * s).cast("double") / (n * (n - 1)).cast("double")
    hundred = F.lit(100).cast("decimal(3,0)")
    return cube.select(
        "measure_id",
        _by_level([F.lit(",".join(level) or "nation") for level in LEVELS]).alias("level"),
        *DIMENSIONS,
        _by_level([F.col(mark) for mark in marks]).alias("county_count"),
        F.col("n").alias("value_count"),
        (F.col("s").cast("decimal(18,0)") / hundred).cast("decimal(16,2)").alias("sum_pct"),
        rounded_ratio(s, n * hundred, 2).alias("avg_pct"),
        F.when(F.col("n") > 1, rounded_stat(F.sqrt(spread) / 100)).alias("stddev_pct"),
        F.col("low").alias("min_pct"),
        F.col("high").alias("max_pct"),
        rounded_ratio(F.col("ws").cast("decimal(30,0)"), F.col("w").cast("decimal(20,0)") * hundred, 2)
        .alias("weighted_avg_pct"),
    )
