"""Analyses over the county x measure fact and the county dimension.

Each function takes DataFrames and parameters and returns a lazy DataFrame.
Unless stated, an analysis reads fact rows that have demographic data.
Statistics follow one convention: means are exact (decimal sum over count)
and rounded half away from zero; percentiles interpolate linearly between
order statistics; spreads are sample standard deviations.

Scale notes: grouped statistics use partial (map-side) aggregation; exact
percentiles keep a value -> count map per group, bounded by the value domain;
per-group top-k runs as a window group limit on both sides of the shuffle;
orderings over whole groups use ``operators.sequence`` instead of a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitalgrid import domain
from vitalgrid.functions import band, classify, exact_mean, is_national_id, rounded_mean, rounded_stat
from vitalgrid.functions.ratios import percent_half_up
from vitalgrid.operators.materialize import join_lookup
from vitalgrid.operators.sequence import equal_count_buckets, ordered_positions

VALUE = "prevalence_pct"


def with_demographics(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("has_acs_data"))


def highest_first() -> list[Column]:
    """Value descending with NULL values first, ties by county key."""
    return [F.col(VALUE).desc_nulls_first(), F.col("county_fips").asc_nulls_last()]


def lowest_first() -> list[Column]:
    """Value ascending with NULL values last, ties by county key."""
    return [F.col(VALUE).asc_nulls_last(), F.col("county_fips").asc_nulls_last()]


def _value_stats(prefix: str = "", median: bool = True) -> list[Column]:
    v = F.col(VALUE)
    stats = [rounded_mean(VALUE).alias(f"avg_{prefix}")]
    if median:
        stats.append(rounded_stat(F.percentile(v, 0.5)).alias(f"median_{prefix}"))
    return stats


# -- rankings -----------------------------------------------------------------


def top_counties_by_measure(fact: DataFrame, measure: str = "DIABETES", k: int = 25) -> DataFrame:
    """The ``k`` highest-value counties of one measure (ties cut by key)."""
    rows = with_demographics(fact).filter(F.col("measure_id") == measure)
    return rows.orderBy(*highest_first()).limit(k).select(
        "county_fips", "county_name", "state_abbr", VALUE, "national_pct_rank", "ci_low", "ci_high",
        "total_population", "median_household_income", "income_quartile",
    )


def county_burden(fact: DataFrame, measures: Sequence[str] = tuple(domain.CORE_MEASURES)) -> DataFrame:
    """Per county: the largest value of each core measure and the burden index,
    the mean of those present rounded half away from zero to 2 decimals;
    counties with none of the measures are dropped."""
    rows = with_demographics(fact).filter(F.col("measure_id").isin(list(measures)))
    aggs = [F.max(F.when(F.col("measure_id") == m, F.col(VALUE))).alias(m) for m in measures]
    attrs = ["county_name", "state_abbr", "total_population", "median_household_income", "income_quartile"]
    per = rows.groupBy("county_fips").agg(*[F.max(a).alias(a) for a in attrs], *aggs)
    total = sum((F.coalesce(F.col(m), F.lit(0)).cast(DecimalType(12, 2)) for m in measures), F.lit(0))
    present = sum((F.col(m).isNotNull().cast("int") for m in measures), F.lit(0))
    burden = F.round(F.try_divide(total.cast(DecimalType(12, 2)), present.cast(DecimalType(12, 0))), 2)
    return per.withColumn("burden_index", burden.cast("double")).filter(present > 0)


def composite_burden_ranking(fact: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` counties by burden index with their national rank (with gaps,
    equal indexes tie).

    The top k rows are taken first: every county that outranks a kept one is
    itself kept, so ranking inside the kept rows gives the national rank."""
    per = county_burden(fact)
    top = per.orderBy(F.col("burden_index").desc_nulls_last(), F.col("county_fips").asc()).limit(k)
    rank = F.rank().over(Window.orderBy(F.col("burden_index").desc_nulls_first())).cast("long")
    return top.select(
        "county_fips", "county_name", "state_abbr", "burden_index", rank.alias("national_burden_rank"),
        "total_population", "median_household_income", "income_quartile",
        F.col("DIABETES").alias("diabetes_pct"), F.col("OBESITY").alias("obesity_pct"),
        F.col("BPHIGH").alias("hypertension_pct"),
    )


def _with_county_count(stats: DataFrame, rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the number of different counties in ``rows`` to the statistics of each group.

    Counted apart, because a distinct count beside a percentile makes Spark shuffle
    one percentile buffer for each county of a group."""
    counts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], "county_fips").agg(F.count(F.lit(1)))
    counts = counts.groupBy(*[f"_{k}" for k in keys]).agg(F.count("county_fips").alias(name))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return stats.join(counts, same).drop(*[f"_{k}" for k in keys])


def _mark_counties(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add a column ``_new_<group>`` for each of ``groups``: 1 in the first row of a measure's
    county with that value of the group, else 0. So its sum counts different counties.

    The rows of a county are brought together once. A distinct count would keep a
    set of all counties of every group."""
    earlier = Window.partitionBy("measure_id", "county_fips").orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_seen", F.collect_set(F.struct(*groups)).over(earlier))

    def new(group: str) -> Column:
        return (~F.exists("_seen", lambda row: row[group].eqNullSafe(F.col(group)))).cast("long")

    return seen.withColumns({f"_new_{group}": new(group) for group in groups}).drop("_seen")


def _state_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    v = F.col(VALUE)
    stats = rows.groupBy(*keys).agg(
        rounded_mean(VALUE).alias("avg_prevalence_pct"),
        rounded_stat(F.percentile(v, 0.5)).alias("median_prevalence_pct"),
        F.min(v).cast("double").alias("min_prevalence_pct"),
        F.max(v).cast("double").alias("max_prevalence_pct"),
        (F.max(v) - F.min(v)).cast("double").alias("within_state_range"),
        exact_mean(VALUE).alias("_mean"),
    )
    return _with_county_count(stats, rows, keys, "county_count")


def state_ranking_all_measures(fact: DataFrame) -> DataFrame:
    """Per state and measure: county count, mean, median, min, max and range,
    with states ranked by unrounded mean within each measure (NULL first).
    The rank window runs over the aggregated (state x measure) rows."""
    rows = with_demographics(fact).filter(F.col("state_abbr") != domain.NATIONAL_STATE)
    stats = _state_stats(rows, ["measure_id", "state_abbr"])
    w = Window.partitionBy("measure_id").orderBy(F.col("_mean").desc_nulls_first())
    return stats.select(
        "measure_id", "state_abbr", "county_count", "avg_prevalence_pct", "median_prevalence_pct",
        "min_prevalence_pct", "max_prevalence_pct", "within_state_range",
        F.rank().over(w).cast("long").alias("state_burden_rank"),
    )


def state_measure_ranking(fact: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """One measure's state statistics, ranked by state mean."""
    rows = fact.filter(F.col("measure_id") == measure)
    return state_ranking_all_measures(rows).drop("measure_id").orderBy(
        F.col("avg_prevalence_pct").desc_nulls_first()
    )


def counties_in_state(fact: DataFrame, measure: str = "DIABETES", state: str = "MS") -> DataFrame:
    """All counties of one state for one measure (no demographic filter)."""
    rows = fact.filter((F.col("measure_id") == measure) & (F.col("state_abbr") == state))
    return rows.orderBy(*highest_first()).select(
        "county_fips", "county_name", VALUE, "state_pct_rank", "national_pct_rank", "median_household_income",
        "pct_uninsured", "income_quartile",
    )


def high_burden_by_income(
    fact: DataFrame, dimension: DataFrame, measure: str = "DIABETES", quartile: int = 1, min_rank: float = 75
) -> DataFrame:
    """Counties of one income quartile whose value ranks in the top quarter
    nationally, with the dimension's size tier (inner join on the key)."""
    rows = with_demographics(fact).filter(
        (F.col("measure_id") == measure) & (F.col("income_quartile") == quartile)
        & (F.col("national_pct_rank") >= min_rank)
    )
    tiers = dimension.select(F.col("county_fips").alias("_k"), F.col("population_size_category").alias("_tier"))
    joined = rows.join(tiers, rows["county_fips"] == tiers["_k"], "inner")
    return joined.orderBy(*highest_first()).select(
        "county_fips", "county_name", "state_abbr", VALUE, "national_pct_rank", "median_household_income",
        "pct_uninsured", "pct_below_poverty", "income_quartile", "uninsured_quartile", "total_population",
        F.col("_tier").alias("population_size_category"),
    )


def high_burden_high_income(fact: DataFrame, measure: str = "DIABETES", min_rank: float = 75) -> DataFrame:
    """Counties in the highest income quartile whose value ranks in the top
    quarter nationally."""
    rows = with_demographics(fact).filter(
        (F.col("measure_id") == measure) & (F.col("income_quartile") == 4) & (F.col("national_pct_rank") >= min_rank)
    )
    return rows.orderBy(*highest_first()).select(
        "county_fips", "county_name", "state_abbr", VALUE, "national_pct_rank", "median_household_income",
        "income_quartile", "pct_uninsured", "pct_65_plus", "population_size_category",
    )


def measure_summary(fact: DataFrame) -> DataFrame:
    """Per measure: counties, mean, median, 10th and 90th percentiles, range."""
    v = F.col(VALUE)
    rows = with_demographics(fact)
    pct = F.percentile(v, F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9)))
    keys = ["measure_id", "measure_short", "measure_category"]
    stats = rows.groupBy(*keys).agg(
        rounded_mean(VALUE).alias("national_avg_pct"),
        pct.alias("_p"),
        (F.max(v) - F.min(v)).cast("double").alias("national_range"),
    )
    return _with_county_count(stats, rows, keys, "counties_with_data").select(
        "measure_id", "measure_short", "measure_category", "counties_with_data", "national_avg_pct",
        rounded_stat(F.col("_p")[0]).alias("national_median_pct"),
        rounded_stat(F.col("_p")[1]).alias("p10_pct"),
        rounded_stat(F.col("_p")[2]).alias("p90_pct"),
        "national_range",
    ).orderBy(F.col("national_avg_pct").desc_nulls_first())


def top_counties_all_measures(fact: DataFrame, k: int = 25) -> DataFrame:
    """For every measure, its ``k`` highest-value counties with their place.

    ``row_number() <= k`` is planned as a window group limit: each map task
    forwards at most k rows per measure, so large measures do not skew."""
    w = Window.partitionBy("measure_id").orderBy(*highest_first())
    rows = with_demographics(fact).withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return rows.select(
        "measure_id", "position", "county_fips", "county_name", "state_abbr", VALUE, "national_pct_rank",
        "ci_low", "ci_high", "total_population", "median_household_income", "income_quartile",
    )


def top_counties_per_state(fact: DataFrame, k: int = 5) -> DataFrame:
    """For every state and measure, its ``k`` highest-value counties (window
    group limit, as in ``top_counties_all_measures``)."""
    rows = with_demographics(fact).filter(F.col("state_abbr") != domain.NATIONAL_STATE)
    w = Window.partitionBy("state_abbr", "measure_id").orderBy(*highest_first())
    rows = rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return rows.select(
        "state_abbr", "measure_id", "position", "county_fips", "county_name", VALUE, "state_pct_rank",
        "national_pct_rank",
    )


# -- segments -----------------------------------------------------------------


def uninsured_scatter(fact: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """One point per county: a measure's value against the uninsured rate."""
    rows = with_demographics(fact).filter(F.col("measure_id") == measure)
    return rows.orderBy(F.col("pct_uninsured").desc_nulls_first(), F.col("county_fips")).select(
        "county_fips", "county_name", "state_abbr", F.col(VALUE).alias("diabetes_prevalence_pct"),
        "pct_uninsured", "median_household_income", "total_population", "population_size_category",
        "income_quartile", "uninsured_quartile",
    )


def segment_breakdown_all(fact: DataFrame, segments: Sequence[str] = tuple(domain.SEGMENTS)) -> DataFrame:
    """Count, mean and sample deviation of every measure within each quartile
    of each segment. The segments are unpivoted with ``stack`` so one
    aggregation (one shuffle) serves all four."""
    rows = _mark_counties(with_demographics(fact).select("county_fips", "measure_id", VALUE, *segments), segments)
    pairs = ", ".join(f"'{s}', {s}, _new_{s}" for s in segments)
    long = rows.select(
        "measure_id", VALUE, F.expr(f"stack({len(segments)}, {pairs}) as (segment, quartile, _new)"),
    ).filter(F.col("quartile").isNotNull())
    return long.groupBy("segment", "quartile", "measure_id").agg(
        F.sum("_new").alias("county_count"),
        rounded_mean(VALUE).alias("avg_prevalence_pct"),
        rounded_stat(F.stddev_samp(VALUE)).alias("stddev_prevalence"),
    )


def income_quartile_breakdown(fact: DataFrame, measures: Sequence[str] = tuple(domain.CORE_MEASURES)) -> DataFrame:
    """Per income quartile and chronic measure: counties, mean and deviation."""
    rows = with_demographics(fact).filter(
        F.col("income_quartile").isNotNull() & F.col("measure_id").isin(list(measures))
    )
    stats = rows.groupBy("income_quartile", "measure_id", "measure_short").agg(
        F.count_distinct("county_fips").alias("county_count"),
        rounded_mean(VALUE).alias("avg_prevalence_pct"),
        rounded_stat(F.stddev_samp(VALUE)).alias("stddev_prevalence"),
    )
    return stats.orderBy("measure_id", "income_quartile")


def _conditional_mean(measure: str, decimals: int = 2) -> Column:
    return rounded_mean(F.when(F.col("measure_id") == measure, F.col(VALUE)), decimals)


def preventive_care_by_coverage(fact: DataFrame) -> DataFrame:
    """Mean use of five preventive services per uninsured-rate quartile."""
    codes = [m for m, _ in domain.PREVENTIVE_MEASURES]
    rows = with_demographics(fact).filter(F.col("uninsured_quartile").isNotNull() & F.col("measure_id").isin(codes))
    stats = rows.groupBy("uninsured_quartile").agg(
        *[_conditional_mean(m).alias(out) for m, out in domain.PREVENTIVE_MEASURES],
        F.count_distinct("county_fips").alias("county_count"),
    )
    return stats.orderBy("uninsured_quartile")


def double_burden_counties(fact: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """Counties in the highest uninsured and lowest income quartiles."""
    rows = with_demographics(fact).filter(
        (F.col("measure_id") == measure) & (F.col("uninsured_quartile") == 4) & (F.col("income_quartile") == 1)
    )
    return rows.orderBy(*highest_first()).select(
        "county_fips", "county_name", "state_abbr", F.col(VALUE).alias("diabetes_prevalence_pct"),
        "pct_uninsured", "pct_below_poverty", "median_household_income", "total_population",
        "population_size_category", "national_pct_rank",
    )


def composition_groups(dimension: DataFrame) -> DataFrame:
    """Dimension keys with their population-composition group."""
    group = classify(domain.COMPOSITION_RULES, domain.COMPOSITION_OTHER)
    return dimension.select(F.col("county_fips").alias("_k"), group.alias("racial_composition_group"))


def _with_composition(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    groups = composition_groups(dimension)
    rows = with_demographics(fact)
    return rows.join(groups, rows["county_fips"] == groups["_k"], "inner").drop("_k")


def composition_comparison(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Health and economic means across the four composition groups. Income
    and uninsured means weigh a county by its number of measure rows."""
    measures = [("DIABETES", "avg_diabetes_pct"), ("OBESITY", "avg_obesity_pct"),
                ("BPHIGH", "avg_hypertension_pct"), ("ACCESS2", "avg_no_insurance_pct")]
    rows = _with_composition(fact.filter(F.col("measure_id").isin([m for m, _ in measures])), dimension)
    stats = rows.groupBy("racial_composition_group").agg(
        F.count_distinct("county_fips").alias("county_count"),
        *[_conditional_mean(m).alias(out) for m, out in measures],
        rounded_mean("median_household_income", 0, 0).alias("avg_median_income"),
        rounded_mean("pct_uninsured").alias("avg_pct_uninsured"),
    )
    return stats.orderBy(F.col("avg_diabetes_pct").desc_nulls_first())


def composition_profile_all_measures(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean value and county count of every measure per composition group."""
    group = "racial_composition_group"
    rows = _with_composition(fact.select("county_fips", "measure_id", VALUE, "has_acs_data"), dimension)
    return _mark_counties(rows, [group]).groupBy(group, "measure_id").agg(
        F.sum(f"_new_{group}").alias("county_count"),
        rounded_mean(VALUE).alias("avg_prevalence_pct"),
    )


def _tier_order(c: str = "population_size_category") -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in domain.SIZE_TIER_LABELS]), F.col(c)).cast("int")


def size_tier_comparison(fact: DataFrame) -> DataFrame:
    """Behaviours, outcomes and economics across the five size tiers."""
    measures = [("DIABETES", "avg_diabetes_pct"), ("OBESITY", "avg_obesity_pct"), ("CSMOKING", "avg_smoking_pct"),
                ("LPA", "avg_no_exercise_pct"), ("DEPRESSION", "avg_depression_pct"),
                ("CHECKUP", "avg_annual_checkup_pct")]
    rows = with_demographics(fact).filter(
        F.col("population_size_category").isNotNull() & F.col("measure_id").isin([m for m, _ in measures])
    )
    stats = rows.groupBy("population_size_category").agg(
        F.count_distinct("county_fips").alias("county_count"),
        *[_conditional_mean(m).alias(out) for m, out in measures],
        rounded_mean("median_household_income", 0, 0).alias("avg_median_income"),
        rounded_mean("pct_uninsured").alias("avg_pct_uninsured"),
    )
    return stats.orderBy(_tier_order())


def size_tier_profile_all_measures(fact: DataFrame) -> DataFrame:
    """Mean value and county count of every measure per size tier."""
    rows = with_demographics(fact).filter(F.col("population_size_category").isNotNull())
    stats = rows.groupBy("population_size_category", "measure_id").agg(
        F.count_distinct("county_fips").alias("county_count"),
        rounded_mean(VALUE).alias("avg_prevalence_pct"),
    )
    return stats.select(
        "population_size_category", _tier_order().alias("tier_order"), "measure_id", "county_count",
        "avg_prevalence_pct",
    )


def social_risk_cluster(fact: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` counties by social-needs score: food insecurity, housing
    insecurity and transport barriers summed (NULL as 0) over 3."""
    measures = [("FOODINSECU", "food_insecurity_pct"), ("HOUSINSECU", "housing_insecurity_pct"),
                ("LACKTRPT", "lack_transport_pct"), ("LONELINESS", "loneliness_pct"),
                ("DIABETES", "diabetes_pct"), ("DEPRESSION", "depression_pct")]
    keys = ["county_fips", "county_name", "state_abbr", "total_population", "income_quartile",
            "median_household_income"]
    rows = with_demographics(fact).filter(F.col("measure_id").isin([m for m, _ in measures]))
    per = rows.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure_id") == m, F.col(VALUE))).alias(out) for m, out in measures]
    ).filter(F.col("food_insecurity_pct").isNotNull() & F.col("housing_insecurity_pct").isNotNull())
    total = sum(
        (F.coalesce(F.col(c), F.lit(0)).cast(DecimalType(12, 2))
         for c in ["food_insecurity_pct", "housing_insecurity_pct", "lack_transport_pct"]),
        F.lit(0).cast(DecimalType(12, 2)),
    )
    score = F.round(total.cast(DecimalType(12, 2)) / F.lit(3).cast(DecimalType(12, 0)), 2).cast("double")
    per = per.withColumn("avg_sdoh_burden", score)
    return per.orderBy(F.col("avg_sdoh_burden").desc_nulls_last(), F.col("county_fips")).limit(k).select(
        *keys[:3], "total_population", "income_quartile", "median_household_income",
        *[out for _, out in measures], "avg_sdoh_burden",
    )


def dental_diabetes_pairs(raw_measures: DataFrame, fact: DataFrame, x: str = "DENTAL", y: str = "DIABETES") -> DataFrame:
    """Each county's raw dental-visit values (every year and repeat) paired
    with its diabetes value, with a dental access tier."""
    r = raw_measures.filter(
        (F.col("measureid") == x) & (F.col("datavaluetypeid") == domain.CRUDE)
        & ~is_national_id(F.col("locationid")) & F.col("data_value").isNotNull()
    ).select(F.col("locationid").alias("_loc"), F.col("data_value").alias("dental_visit_pct"))
    c = with_demographics(fact).filter(F.col("measure_id") == y)
    joined = c.join(r, c["county_fips"] == r["_loc"], "inner")
    return joined.orderBy(F.col("dental_visit_pct").asc_nulls_last()).select(
        "county_fips", "county_name", "state_abbr", "dental_visit_pct", F.col(VALUE).alias("diabetes_pct"),
        "median_household_income", "pct_uninsured", "income_quartile", "total_population",
        band("dental_visit_pct", domain.DENTAL_TIERS, domain.DENTAL_TIER_LAST).alias("dental_access_tier"),
    )


# -- outliers, disparities, distributions -------------------------------------


def _outliers(fact: DataFrame, z: float) -> DataFrame:
    """Counties at least ``z`` sample deviations above their state mean, with the
    exact ratio as ``_z``. State statistics are a small aggregated table joined back
    (broadcast after a size check)."""
    rows = with_demographics(fact).filter(F.col("state_abbr") != domain.NATIONAL_STATE)
    stats = rows.groupBy("state_abbr", "measure_id").agg(
        exact_mean(VALUE).alias("_mean"),
        F.stddev_samp(VALUE).try_cast(DecimalType(38, 12)).alias("_sd"),
    )
    joined = join_lookup(rows.filter(F.col(VALUE).isNotNull()), stats, ["state_abbr", "measure_id"])
    # Narrow operands leave the quotient 18 decimals; wide ones would cut it to 6.
    above = (F.col(VALUE).cast(DecimalType(18, 6)) - F.col("_mean")).cast(DecimalType(20, 12))
    zval = F.try_divide(above, F.col("_sd").cast(DecimalType(20, 12)))
    out = joined.withColumn("_z", F.when(F.col("_sd") != 0, zval)).filter(F.col("_z") >= F.lit(z))
    return out.select(
        "measure_id", "county_fips", "county_name", "state_abbr", VALUE,
        rounded_stat(F.col("_mean")).alias("state_avg_pct"),
        rounded_stat(F.col("_sd")).alias("state_stddev"),
        rounded_stat(F.col("_z")).alias("z_score"),
        "median_household_income", "pct_uninsured", "total_population", "_z",
    )


def state_outliers_all_measures(fact: DataFrame, z: float = 1.5) -> DataFrame:
    """Within-state high outliers of every measure."""
    return _outliers(fact, z).drop("_z")


def state_outliers(fact: DataFrame, measure: str = "DIABETES", z: float = 1.5) -> DataFrame:
    """One measure's within-state high outliers, highest z first."""
    out = _outliers(fact.filter(F.col("measure_id") == measure), z)
    return out.orderBy(F.col("_z").desc(), F.col("county_fips")).drop("measure_id", "_z")


def state_disparity_all_measures(fact: DataFrame, min_entities: int = 5) -> DataFrame:
    """Best-to-worst county gap per state and measure for states with at least
    ``min_entities`` counties; the worst county's name is the greatest name
    among rows holding the maximum value."""
    v = F.col(VALUE)
    rows = with_demographics(fact).filter(F.col("state_abbr") != domain.NATIONAL_STATE)
    stats = rows.groupBy("state_abbr", "measure_id", "measure_short").agg(
        F.count_distinct("county_fips").alias("county_count"),
        F.min(v).cast("double").alias("best_county_pct"),
        F.max(v).cast("double").alias("worst_county_pct"),
        (F.max(v) - F.min(v)).cast("double").alias("disparity_gap"),
        rounded_mean(VALUE).alias("state_avg_pct"),
        rounded_stat(F.stddev_samp(VALUE)).alias("stddev_pct"),
        F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col("county_name").alias("n")))).alias("_worst"),
    )
    return stats.filter(F.col("county_count") >= min_entities).select(
        "state_abbr", "measure_id", "measure_short", "county_count", "best_county_pct", "worst_county_pct",
        "disparity_gap", "state_avg_pct", "stddev_pct", F.col("_worst.n").alias("worst_county_name"),
    )


def state_disparity(fact: DataFrame, measure: str = "DIABETES", min_entities: int = 5) -> DataFrame:
    out = state_disparity_all_measures(fact.filter(F.col("measure_id") == measure), min_entities)
    return out.orderBy(F.col("disparity_gap").desc_nulls_first(), "state_abbr")


def measure_deciles_all(fact: DataFrame, k: int = 10, num_partitions: int | None = None) -> DataFrame:
    """``k`` equal-count value buckets per measure (NULL values last, ties by
    key) with count, min, max and mean of each.

    The results do not depend on which of several equal values lies in which bucket. So
    the few different values of a measure are put into buckets with their counts, not all
    counties."""
    v = F.col(VALUE)
    values = with_demographics(fact).groupBy("measure_id", VALUE).agg(F.count(F.lit(1)).alias("n"))
    buckets = equal_count_buckets(values, ["measure_id"], [v.asc_nulls_last()], k, "decile", num_partitions, times="n")
    return buckets.groupBy("measure_id", "decile").agg(
        F.sum("n").alias("county_count"),
        F.min(v).cast("double").alias("min_pct"),
        F.max(v).cast("double").alias("max_pct"),
        rounded_mean(VALUE, times="n").alias("avg_pct"),
    )


def obesity_deciles(fact: DataFrame, measure: str = "OBESITY", k: int = 10) -> DataFrame:
    out = measure_deciles_all(fact.filter(F.col("measure_id") == measure), k)
    return out.drop("measure_id").orderBy("decile")


def cumulative_coverage_all_measures(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """For every measure, the running population from the highest value down
    and its share of the measure's total population; every row is returned."""
    rows = with_demographics(fact).select("measure_id", "county_fips", VALUE, "total_population")
    ranked = ordered_positions(
        rows, ["measure_id"], highest_first(), position="position",
        running=[("total_population", "cumulative_population")], num_partitions=num_partitions,
    )
    totals = rows.groupBy("measure_id").agg(F.sum("total_population").alias("_total"))
    out = join_lookup(ranked, totals, ["measure_id"])
    return out.select(
        "measure_id", F.col("position").cast("long").alias("position"), "county_fips", VALUE, "total_population",
        F.col("cumulative_population").cast("long").alias("cumulative_population"),
        percent_half_up(F.col("cumulative_population"), F.col("_total")).alias("cumulative_pop_pct"),
    )


def cumulative_population_coverage(fact: DataFrame, measure: str = "DIABETES", k: int = 100) -> DataFrame:
    """The first ``k`` counties from the highest value down with the running
    population and its share of all counties' population.

    The top k are taken first (a distributed top-k); the total over all rows
    is one aggregate, brought to the driver as a single number."""
    rows = with_demographics(fact).filter(F.col("measure_id") == measure)
    total = rows.agg(F.sum("total_population").alias("t")).first()["t"]
    top = rows.orderBy(*highest_first()).limit(k)
    w = Window.orderBy(*highest_first()).rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("total_population").over(w)
    out = top.withColumn("cumulative_population", cum.cast("long"))
    pct = percent_half_up(F.col("cumulative_population"), F.lit(total).cast("long")) if total is not None else F.lit(None)
    return out.select(
        "county_fips", "county_name", "state_abbr", VALUE, "total_population", "cumulative_population",
        pct.cast("double").alias("cumulative_pop_pct_of_us"),
    ).orderBy(*highest_first())


def state_rank_curves_all_states(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """For every state and measure: each county's place from the highest
    value down and the centred three-county moving average."""
    rows = with_demographics(fact).filter(F.col("state_abbr") != domain.NATIONAL_STATE)
    rows = rows.select("state_abbr", "measure_id", "county_fips", "county_name", VALUE)
    ranked = ordered_positions(
        rows, ["state_abbr", "measure_id"], highest_first(), position="county_rank_in_state",
        neighbors=[(VALUE, "_prev", "_next")], num_partitions=num_partitions,
    )
    vals = [F.col("_prev"), F.col(VALUE), F.col("_next")]
    total = sum((F.coalesce(c, F.lit(0)).cast(DecimalType(12, 2)) for c in vals), F.lit(0).cast(DecimalType(12, 2)))
    present = sum((c.isNotNull().cast("int") for c in vals), F.lit(0))
    avg = F.round(F.try_divide(total.cast(DecimalType(12, 2)), present.cast(DecimalType(12, 0))), 2).cast("double")
    return ranked.select(
        "state_abbr", "measure_id", F.col("county_rank_in_state").cast("long").alias("county_rank_in_state"),
        "county_fips", "county_name", VALUE, F.when(present > 0, avg).alias("moving_avg_3_county"),
    )


def smoothed_state_rank_curve(fact: DataFrame, measure: str = "DIABETES", state: str = "TX") -> DataFrame:
    rows = fact.filter((F.col("measure_id") == measure) & (F.col("state_abbr") == state))
    out = state_rank_curves_all_states(rows)
    return out.select("state_abbr", "county_name", "county_rank_in_state", VALUE, "moving_avg_3_county").orderBy(
        "county_rank_in_state"
    )


def burden_index_by_state(fact: DataFrame) -> DataFrame:
    """Per state, the distribution of its counties' (rounded) burden index,
    states ranked by unrounded mean (rank over the per-state rows)."""
    per = county_burden(fact).filter(F.col("state_abbr") != domain.NATIONAL_STATE)
    stats = per.groupBy("state_abbr").agg(
        F.count(F.lit(1)).alias("county_count"),
        rounded_mean("burden_index").alias("avg_burden_index"),
        F.max("burden_index").alias("max_burden_index"),
        F.min("burden_index").alias("min_burden_index"),
        exact_mean("burden_index").alias("_mean"),
    )
    w = Window.orderBy(F.col("_mean").desc_nulls_first())
    return stats.select(
        "state_abbr", "county_count", "avg_burden_index", "max_burden_index", "min_burden_index",
        F.rank().over(w).cast("long").alias("state_rank"),
    )


def crude_vs_age_adjusted(crude: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Staged crude and age-adjusted values of the same county and measure."""
    c = crude.select("county_fips", "measure_id", "state_abbr", F.col("data_year").alias("crude_year"),
                     F.col(VALUE).alias("crude_pct"))
    a = adjusted.select("county_fips", "measure_id", F.col("data_year").alias("adjusted_year"),
                        F.col(VALUE).alias("age_adjusted_pct"))
    j = c.join(a, ["county_fips", "measure_id"], "inner")
    return j.select(
        "county_fips", "measure_id", "state_abbr", "crude_year", "adjusted_year", "crude_pct", "age_adjusted_pct",
        (F.col("age_adjusted_pct") - F.col("crude_pct")).cast(DecimalType(7, 2)).alias("difference"),
    )
