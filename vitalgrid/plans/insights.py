"""Cohort, gap, benchmark and association analyses over the fact.

These answer the questions dashboards ask beside the ranked tables: how a
cohort compares with the nation, how far apart quartiles are, where a
county sits against its state and the nation, and how strongly measures and
demographics move together. Group statistics are small aggregated tables
joined back with a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitalgrid import domain
from vitalgrid.functions import exact_mean, rounded_stat
from vitalgrid.operators.materialize import join_lookup
from vitalgrid.plans.analyses import VALUE, with_demographics


def default_cohort() -> Column:
    """Highest uninsured quartile and lowest income quartile."""
    return (F.col("uninsured_quartile") == 4) & (F.col("income_quartile") == 1)


def cohort_summary(fact: DataFrame, measure: str = "DIABETES", cohort: Column | None = None) -> DataFrame:
    """Size and mean of a cohort beside the national figures for one measure
    (a NULL predicate excludes the row). One aggregate pass."""
    cohort = default_cohort() if cohort is None else cohort
    rows = with_demographics(fact).filter(F.col("measure_id") == measure)
    inside = F.coalesce(cohort, F.lit(False))
    in_value = F.when(inside, F.col(VALUE))
    stats = rows.agg(
        F.count_distinct(F.when(inside, F.col("county_fips"))).alias("cohort_counties"),
        exact_mean(in_value).alias("_c"),
        F.count_distinct("county_fips").alias("national_counties"),
        exact_mean(VALUE).alias("_n"),
    )
    return stats.select(
        F.lit(measure).alias("measure_id"),
        "cohort_counties",
        rounded_stat(F.col("_c")).alias("cohort_avg_pct"),
        "national_counties",
        rounded_stat(F.col("_n")).alias("national_avg_pct"),
        rounded_stat(F.col("_c") - F.col("_n")).alias("difference"),
    )


def quartile_gap(fact: DataFrame, segment: str = "income_quartile") -> DataFrame:
    """Per measure, the gap between the means of quartile 1 and quartile 4 of
    ``segment``: absolute, and relative to quartile 4."""
    if segment not in domain.SEGMENTS:
        raise ValueError(f"segment must be one of {domain.SEGMENTS}")
    rows = with_demographics(fact).filter(F.col(segment).isin(1, 4))
    stats = rows.groupBy("measure_id").agg(
        exact_mean(F.when(F.col(segment) == 1, F.col(VALUE))).alias("_q1"),
        exact_mean(F.when(F.col(segment) == 4, F.col(VALUE))).alias("_q4"),
    ).filter(F.col("_q1").isNotNull() & F.col("_q4").isNotNull())
    gap = F.col("_q1") - F.col("_q4")
    narrow = "decimal(20,12)"  # wide operands would cut the quotient to 6 decimals
    rel = F.when(F.col("_q4") != 0, F.try_divide((gap * F.lit(100)).cast(narrow), F.col("_q4").cast(narrow)))
    return stats.select(
        F.lit(segment).alias("segment"),
        "measure_id",
        rounded_stat(F.col("_q1")).alias("q1_avg_pct"),
        rounded_stat(F.col("_q4")).alias("q4_avg_pct"),
        rounded_stat(gap).alias("absolute_gap"),
        rounded_stat(rel).alias("relative_gap_pct"),
    )


def county_vs_benchmarks(fact: DataFrame, county_fips: str | None = None) -> DataFrame:
    """Every county's measures beside its state mean and the national mean,
    with the differences (computed from unrounded means)."""
    rows = with_demographics(fact)
    state = rows.groupBy("state_abbr", "measure_id").agg(exact_mean(VALUE).alias("_state"))
    nation = rows.groupBy("measure_id").agg(exact_mean(VALUE).alias("_nation"))
    joined = join_lookup(join_lookup(rows, state, ["state_abbr", "measure_id"]), nation, ["measure_id"])
    if county_fips is not None:
        joined = joined.filter(F.col("county_fips") == county_fips)
    v = F.col(VALUE).cast(DecimalType(18, 6))
    return joined.select(
        "county_fips", "county_name", "state_abbr", "measure_id", VALUE,
        rounded_stat(F.col("_state")).alias("state_avg_pct"),
        rounded_stat(F.col("_nation")).alias("national_avg_pct"),
        rounded_stat(v - F.col("_state")).alias("diff_vs_state"),
        rounded_stat(v - F.col("_nation")).alias("diff_vs_nation"),
    )


def significantly_high_counties(fact: DataFrame) -> DataFrame:
    """Rows whose lower confidence limit lies above the national mean."""
    rows = with_demographics(fact)
    nation = rows.groupBy("measure_id").agg(exact_mean(VALUE).alias("_nation"))
    joined = join_lookup(rows.filter(F.col("ci_low").isNotNull()), nation, ["measure_id"])
    kept = joined.filter(F.col("ci_low").cast(DecimalType(18, 6)) > F.col("_nation"))
    return kept.select(
        "measure_id", "county_fips", "county_name", "state_abbr", VALUE, "ci_low", "ci_high",
        rounded_stat(F.col("_nation")).alias("national_avg_pct"),
    )


def scatter_trend_line(fact: DataFrame, measure: str = "DIABETES", x: str = "pct_uninsured") -> DataFrame:
    """Least-squares line of a measure's value on ``x`` with its r squared.
    Built-in regression aggregates, merged map-side."""
    rows = with_demographics(fact).filter(F.col("measure_id") == measure)
    xv = F.col(x).cast("double")
    yv = F.col(VALUE).cast("double")
    both = rows.filter(F.col(x).isNotNull() & F.col(VALUE).isNotNull())
    stats = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yv, xv).alias("_slope"),
        F.regr_intercept(yv, xv).alias("_icpt"),
        F.var_pop(xv).alias("_vx"),
        F.var_pop(yv).alias("_vy"),
        F.corr(xv, yv).alias("_r"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return stats.select(
        F.lit(measure).alias("measure_id"),
        F.lit(x).alias("x_column"),
        "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("_r") * F.col("_r")).alias("r2"),
    )


def county_measure_matrix(fact: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per county with the largest value of each measure."""
    rows = with_demographics(fact).filter(F.col("measure_id").isin(list(measures)))
    return rows.groupBy("county_fips").agg(
        *[F.max(F.when(F.col("measure_id") == m, F.col(VALUE))).cast("double").alias(m) for m in measures]
    )


def _pair_moments(measures: Sequence[str]):
    """Per-partition moments of every measure pair over the rows holding both
    values, computed with matrix products (numpy) on Arrow batches."""
    import numpy as np
    import pandas as pd

    k = len(measures)
    ia, ib = np.triu_indices(k, 1)

    def moments(batches):
        acc = None
        for pdf in batches:
            x = pdf[list(measures)].to_numpy(dtype="float64", na_value=np.nan)
            present = (~np.isnan(x)).astype("float64")
            x0 = np.nan_to_num(x, nan=0.0)
            sq = x0 * x0
            part = np.stack([
                present.T @ present,  # n
                x0.T @ present,  # sum of a over rows having b
                present.T @ x0,  # sum of b over rows having a
                sq.T @ present,
                present.T @ sq,
                x0.T @ x0,
            ])
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pd.DataFrame({
                "measure_a": [measures[i] for i in ia], "measure_b": [measures[j] for j in ib],
                "n": acc[0][ia, ib].round().astype("int64"), "sa": acc[1][ia, ib], "sb": acc[2][ia, ib],
                "saa": acc[3][ia, ib], "sbb": acc[4][ia, ib], "sab": acc[5][ia, ib],
            })

    return moments


def measure_correlation_matrix(fact: DataFrame) -> DataFrame:
    """Pearson correlation across counties for every pair of measures present,
    over the counties having both values.

    Counties become one row with a column per measure (map-side combined).
    Each partition then reduces its rows to pair moments with matrix products
    and the moments are summed per pair, so the shuffle carries one small
    row per pair and partition, and no pair of rows is materialised."""
    measures = sorted(
        r["measure_id"] for r in with_demographics(fact).select("measure_id").distinct().collect()
    )
    spark = fact.sparkSession
    if len(measures) < 2:
        return spark.createDataFrame([], "measure_a string, measure_b string, n bigint, r double")
    wide = county_measure_matrix(fact, measures).drop("county_fips")
    schema = ("measure_a string, measure_b string, n bigint, sa double, sb double, saa double, sbb double, "
              "sab double")
    parts = wide.mapInPandas(_pair_moments(measures), schema)
    sums = parts.groupBy("measure_a", "measure_b").agg(
        *[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]]
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    tol = F.lit(1e-12)
    ok = (F.col("n") >= 2) & (va > tol * n * F.col("saa")) & (vb > tol * n * F.col("sbb"))
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb)))
    all_pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]], "measure_a string, measure_b string"
    )
    out = all_pairs.join(sums, ["measure_a", "measure_b"], "left")
    return out.select(
        "measure_a", "measure_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(ok, r).alias("r"),
    )
