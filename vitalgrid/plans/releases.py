"""Measures over all yearly releases: a fact by data year, and trends in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.functions import decimal_or_null, parse_double, zero_fill
from vitalgrid.functions.aggregates import rounded_stat
from vitalgrid.functions.ratios import rounded_ratio
from vitalgrid.operators.dedup import latest_per_key
from vitalgrid.operators.materialize import store
from vitalgrid.operators.ranking import with_percent_ranks
from vitalgrid.plans.staging import drop_national_and_missing

#: Release that the current measure records belong to.
CURRENT_RELEASE = 2025
#: Years are counted from here in sums of squares, which keeps these small.
_YEAR_ZERO = 2000


def release_values(current: DataFrame, archived: DataFrame, id_width: int, current_release: int) -> DataFrame:
    """Crude records of all releases in one form, without the national rows."""
    def read(records: DataFrame, release: Column, updated_at: Column) -> DataFrame:
        return records.filter(F.col("datavaluetypeid") == domain.CRUDE).select(
            zero_fill("locationid", id_width).alias("county_fips"),
            F.col("measureid").alias("measure_id"),
            F.trim("year").try_cast("int").alias("data_year"),
            F.col("stateabbr").alias("state_abbr"),
            release.alias("release"),
            updated_at.alias("updated_at"),
            parse_double("data_value").alias("data_value"),
        )

    rows = read(current, F.lit(current_release), F.col("updated_at")).unionByName(
        read(archived, F.trim("release").try_cast("int"), F.lit(None).cast("timestamp_ntz"))
    )
    return drop_national_and_missing(rows, "county_fips")


def build_metrics_timeseries(current: DataFrame, archived: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH,
                             current_release: int = CURRENT_RELEASE) -> DataFrame:
    """One row per county, measure and data year, from the newest release that has it.

    ``current`` holds the landed records of ``current_release``, ``archived`` those of
    earlier ones. Ranks compare the counties of one measure and data year; the change
    is the one since the nearest earlier data year that has a value."""
    rows = release_values(current, archived, id_width, current_release)
    newest = latest_per_key(
        rows,
        ["county_fips", "measure_id", "data_year"],
        [F.col(c).desc_nulls_last() for c in ("release", "updated_at", "data_value", "state_abbr")],
    ).withColumn("prevalence_pct", decimal_or_null("data_value", 6, 2))
    earlier = Window.partitionBy("county_fips", "measure_id").orderBy("data_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    change = F.col("prevalence_pct") - F.last("prevalence_pct", ignorenulls=True).over(earlier)
    changes = store(newest.withColumn("change_pct_points", change.cast("decimal(7,2)")))
    ranked = with_percent_ranks(changes, "prevalence_pct", {"national_pct_rank": ["measure_id", "data_year"]})
    return ranked.select("county_fips", "measure_id", "data_year", "state_abbr", "release", "prevalence_pct",
                         "national_pct_rank", "change_pct_points")


def county_trend_lines(timeseries: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line of the value on the data year per county and measure with at
    least ``min_years`` values, ranked within the measure by slope.

    All sums are whole numbers (values in hundredths), so the three rounded results
    follow from their exact values whatever the order of the rows."""
    x = (F.col("data_year") - _YEAR_ZERO).cast("decimal(10,0)")
    y = (F.col("prevalence_pct") * 100).cast("decimal(10,0)")
    sums = timeseries.filter(F.col("prevalence_pct").isNotNull()).groupBy("county_fips", "measure_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("data_year").alias("first_year"),
        F.max("data_year").alias("last_year"),
        *[F.sum(term).cast("decimal(18,0)").alias(name)
          for name, term in {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y, "syy": y * y}.items()],
    ).filter(F.col("n_years") >= min_years)
    n = F.col("n_years").cast("decimal(6,0)")
    last = (F.col("last_year") - _YEAR_ZERO).cast("decimal(6,0)")
    moments = sums.withColumns({
        "vx": (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("decimal(12,0)"),
        "vy": (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("decimal(18,0)"),
        "cxy": (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("decimal(15,0)"),
        "to_last": (n * last - F.col("sx")).cast("decimal(8,0)"),
    })
    lines = store(moments.select(
        "county_fips", "measure_id", "n_years", "first_year", "last_year",
        rounded_ratio(F.col("cxy"), F.col("vx") * 100, 3).alias("slope_per_year"),
        rounded_ratio(F.col("sy") * F.col("vx") + F.col("cxy") * F.col("to_last"), n * F.col("vx") * 100, 3)
        .alias("fitted_last_pct"),
        rounded_ratio(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"), 3).alias("r2"),
    ))
    # Slopes have three decimals, so a measure has few different ones: these are ranked, not the counties.
    steeper = Window.partitionBy("measure_id").orderBy(F.col("slope_per_year").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = lines.groupBy("measure_id", "slope_per_year").agg(F.count(F.lit(1)).alias("_n")).select(
        "measure_id", "slope_per_year", (F.coalesce(F.sum("_n").over(steeper), F.lit(0)) + 1).alias("rise_rank")
    )
    return lines.join(ranks, ["measure_id", "slope_per_year"]).select(
        "county_fips", "measure_id", "n_years", "first_year", "last_year", "slope_per_year", "fitted_last_pct", "r2",
        "rise_rank",
    )


#: Factor of the Kolmogorov-Smirnov bound at a significance of 5%.
KS_FACTOR = 1.36


def release_drift_report(current: DataFrame, archived: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH,
                         current_release: int = CURRENT_RELEASE) -> DataFrame:
    """Compare the county values of each measure and release with the release before.

    ``distance`` is the Kolmogorov-Smirnov distance, the greatest difference between the
    shares of counties with a value up to any point; ``moved`` says that chance alone
    would rarely give it. Percentages have few different values, so running counts over
    these replace a sort of all counties."""
    newest = latest_per_key(
        release_values(current, archived, id_width, current_release),
        ["county_fips", "measure_id", "release"],
        [F.col(c).desc_nulls_last() for c in ("data_year", "updated_at", "data_value")],
    )
    held_before = F.lag("release").over(Window.partitionBy("county_fips", "measure_id").orderBy("release"))
    values = newest.filter(F.col("data_value").isNotNull() & F.col("release").isNotNull()).select(
        "measure_id", "release", "data_value", held_before.alias("held_before")
    )
    by_release = Window.partitionBy("measure_id").orderBy("release")
    counted = store(values.groupBy("measure_id", "release", "data_value", "held_before").agg(
        F.count(F.lit(1)).alias("n")
    ))
    # One row for each measure and release.
    releases = store(counted.groupBy("measure_id", "release").agg(
        F.sum("n").alias("counties")
    ).withColumns({
        "previous_release": F.lag("release").over(by_release),
        "previous_counties": F.lag("counties").over(by_release),
        "next_release": F.lead("release").over(by_release),
    }))
    medians = counted.groupBy("measure_id", "release").agg(F.expr("percentile(data_value, 0.5, n)").alias("median"))
    medians = medians.withColumn("previous_median", F.lag("median").over(by_release))

    known = counted.join(releases, ["measure_id", "release"])
    common = known.filter(F.col("held_before") == F.col("previous_release")).groupBy("measure_id", "release").agg(
        F.sum("n").alias("common_counties")
    )
    own = known.select("measure_id", "release", "data_value", F.col("n").alias("here"), F.lit(0).alias("there"))
    before = known.filter("next_release IS NOT NULL").select(
        "measure_id", F.col("next_release").alias("release"), "data_value", F.lit(0).alias("here"), F.col("n").alias("there")
    )
    steps = own.unionByName(before).groupBy("measure_id", "release", "data_value").agg(
        F.sum("here").alias("here"), F.sum("there").alias("there")
    )
    so_far = Window.partitionBy("measure_id", "release").orderBy("data_value")
    running = steps.select("measure_id", "release", *[F.sum(side).over(so_far).alias(side) for side in ("here", "there")])
    n, m = F.col("counties"), F.col("previous_counties")
    gaps = running.join(releases.filter("previous_release IS NOT NULL"), ["measure_id", "release"]).groupBy(
        "measure_id", "release", "previous_release", "counties", "previous_counties"
    ).agg(F.max(F.abs(F.col("here") * m - F.col("there") * n)).alias("gap"))
    distance = F.col("gap") / (n * m)
    return (
        gaps.join(common, ["measure_id", "release"], "left")
        .join(medians, ["measure_id", "release"])
        .select(
            "measure_id", "release", "previous_release", "counties", "previous_counties",
            F.coalesce("common_counties", F.lit(0)).alias("common_counties"),
            rounded_stat(F.col("median") - F.col("previous_median")).alias("median_change"),
            distance.alias("distance"),
            (distance > KS_FACTOR * F.sqrt((n + m) / (n * m))).alias("moved"),
        )
    )
