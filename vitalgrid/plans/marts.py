"""Marts: the enriched measures, the county dimension, the county x measure
fact and the wide dashboard extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitalgrid import domain
from vitalgrid.functions import band, half_even, mean_of_present
from vitalgrid.operators.materialize import gather, store
from vitalgrid.operators.ranking import with_percent_ranks
from vitalgrid.operators.sequence import equal_count_buckets

ENRICHED_MEASURE_COLUMNS = [
    "county_fips", "county_name", "state_abbr", "state_name", "data_year", "measure_category", "category_id",
    "measure_name", "measure_id", "measure_short", "prevalence_pct", "ci_low", "ci_high", "total_population",
    "population_18_plus",
]
ENRICHED_DEMOGRAPHIC_COLUMNS = [
    "median_age", "median_household_income", "pct_uninsured", "pct_65_plus", "pct_below_poverty", "pct_white",
    "pct_black", "pct_asian", "pct_hispanic", "pop_white_alone", "pop_black_alone", "pop_asian_alone",
    "pop_hispanic_latino",
]


def enrich_measures(measures: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join of staged measures to staged demographics on ``county_fips``.

    Names and populations come from the measures; unmatched measure rows stay
    with NULL demographics and ``has_acs_data`` false. The demographics side
    is one row per county, so it is the smaller side; adaptive execution
    broadcasts it when its measured size allows and shuffles both otherwise."""
    d = demographics.select(
        F.col("county_fips").alias("_d_fips"), *ENRICHED_DEMOGRAPHIC_COLUMNS, F.lit(True).alias("_matched")
    )
    joined = measures.join(d, measures["county_fips"] == d["_d_fips"], "left")
    return joined.select(
        *[measures[c] for c in ENRICHED_MEASURE_COLUMNS],
        *ENRICHED_DEMOGRAPHIC_COLUMNS,
        F.coalesce(F.col("_matched"), F.lit(False)).alias("has_acs_data"),
    )


DIMENSION_QUARTILES = [
    ("income_quartile", "median_household_income"),
    ("uninsured_quartile", "pct_uninsured"),
    ("poverty_quartile", "pct_below_poverty"),
    ("population_quartile", "total_population"),
]


def build_county_dimension(demographics: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Staged demographics with four quartiles (1 = lowest, NULL values last,
    ties by county key, earlier buckets one row larger) and a size tier.

    Quartiles are exact global ``NTILE(4)``, computed without an
    unpartitioned window: the four sort columns are unpivoted into one
    (segment, value) table, bucketed per segment in one range-partitioned
    pass (see ``operators.sequence``), and pivoted back by row id."""
    cols = [c for c in demographics.columns if c != "county_fips_3"]
    dim = store(demographics.select(*cols).withColumn("_rid", F.monotonically_increasing_id()))
    stacked = dim.select(
        "_rid",
        "county_fips",
        F.explode(F.array(*[
            F.struct(F.lit(out).alias("segment"), F.col(value).cast(DecimalType(18, 2)).alias("value"))
            for out, value in DIMENSION_QUARTILES
        ])).alias("_s"),
    ).select("_rid", "county_fips", "_s.segment", "_s.value")
    order = [F.col("value").asc_nulls_last(), F.col("county_fips").asc_nulls_last(), F.col("_rid").asc()]
    buckets = equal_count_buckets(stacked, ["segment"], order, 4, "quartile", num_partitions=num_partitions)
    wide = buckets.groupBy("_rid").agg(
        *[F.max(F.when(F.col("segment") == out, F.col("quartile"))).alias(out) for out, _ in DIMENSION_QUARTILES]
    )
    dim = dim.join(wide, "_rid", "left")
    dim = dim.withColumn(
        "population_size_category", band("total_population", domain.SIZE_TIERS, domain.SIZE_TIER_LAST)
    )
    return dim.select(*cols, *[q for q, _ in DIMENSION_QUARTILES], "population_size_category")


FACT_COLUMNS = [
    "county_fips", "measure_id", "county_name", "state_abbr", "state_name", "data_year", "measure_category",
    "measure_name", "measure_short", "prevalence_pct", "ci_low", "ci_high", "total_population",
    "population_18_plus", "median_household_income", "pct_uninsured", "pct_below_poverty", "pct_65_plus",
    "median_age", "pct_white", "pct_black", "pct_asian", "pct_hispanic", "national_pct_rank", "state_pct_rank",
    "income_quartile", "uninsured_quartile", "poverty_quartile", "population_quartile",
    "population_size_category", "has_acs_data",
]
SEGMENT_COLUMNS = [
    "income_quartile", "uninsured_quartile", "poverty_quartile", "population_quartile", "population_size_category",
]


def build_health_fact(enriched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enriched rows with national (per measure) and state (per state and
    measure) percentile ranks over all rows, then the county's segments from
    the dimension (left join; NULL when unmatched).

    The enriched rows are materialised once because both the rank counts
    and the output read them. The segments join before that, while the rows still lie by
    county, so these are not shuffled again. They come as a list for each county: one that the
    dimension repeats counts once in the ranks and gives its rows after them."""
    segments = dimension.groupBy(F.col("county_fips").alias("_k_fips")).agg(
        F.collect_list(F.struct(*SEGMENT_COLUMNS)).alias("_segments")
    )
    placed = store(enriched.join(segments, enriched["county_fips"] == segments["_k_fips"], "left").drop("_k_fips"))
    ranked = with_percent_ranks(
        placed,
        "prevalence_pct",
        {"national_pct_rank": ["measure_id"], "state_pct_rank": ["state_abbr", "measure_id"]},
    )
    return ranked.select("*", F.inline_outer("_segments")).select(*FACT_COLUMNS)


WIDE_ATTRIBUTES = [
    "county_name", "state_abbr", "state_name", "total_population", "median_household_income", "pct_uninsured",
    "pct_below_poverty", "pct_65_plus", "pct_white", "pct_black", "pct_hispanic", "income_quartile",
    "uninsured_quartile", "poverty_quartile", "population_size_category",
]


def build_wide_extract(fact: DataFrame, measures=tuple(domain.WIDE_MEASURES)) -> DataFrame:
    """One row per county with demographic data: its attributes, ``prev_<m>``
    and ``rank_<m>`` for each measure (a fixed schema even when a measure is
    absent) and ``burden_index``, the mean of the core measures present,
    rounded half to even at 2 decimals on the double value.

    A single ``groupBy(county_fips)`` with conditional aggregates replaces a
    pivot per value plus merges. A fact that is stored by measure gives a task few rows of
    a county. Grouping there would turn each into a wide row, so the narrow ones are
    gathered by county first."""
    rows = gather(
        fact.filter(F.col("has_acs_data")).select(
            "county_fips", "measure_id", "prevalence_pct", "national_pct_rank", *WIDE_ATTRIBUTES
        ),
        "county_fips",
    )
    measures = sorted(measures)
    # Attributes are meant to be constant per county; where delivered rows
    # differ (e.g. a name with a trailing space) the greatest value is kept,
    # so the pick does not depend on row order.
    aggs = [F.max(c).alias(c) for c in WIDE_ATTRIBUTES]
    for m in measures:
        hit = F.col("measure_id") == F.lit(m)
        aggs.append(F.max(F.when(hit, F.col("prevalence_pct"))).alias(f"prev_{m.lower()}"))
    for m in measures:
        hit = F.col("measure_id") == F.lit(m)
        aggs.append(F.max(F.when(hit, F.col("national_pct_rank"))).alias(f"rank_{m.lower()}"))
    wide = rows.groupBy("county_fips").agg(*aggs)
    core = [f"prev_{m.lower()}" for m in domain.CORE_MEASURES if m in measures]
    return wide.withColumn("burden_index", half_even(mean_of_present(core), 2))
