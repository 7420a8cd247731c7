"""Estimates of values that are suppressed or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.operators.materialize import join_lookup, store
from vitalgrid.plans.releases import CURRENT_RELEASE, release_values

#: Weights of the latest earlier value and of the one before it.
EARLIER_WEIGHTS = (0.8, 0.2)
#: A larger change between two years, in hundredths, counts as this much: it is rather an error in a record.
LARGEST_CHANGE = 500
#: Where nothing else is known of a measure.
MIDDLE_OF_SCALE = 5000


def _mean_of_others(total: str, count: str, own: Column) -> Column:
    """Mean of a group without the row's ``own`` value, which may be NULL; NULL if no other has one."""
    others = F.col(count) - own.isNotNull().cast("long")
    return F.when(others > 0, (F.col(total) - F.coalesce(own, F.lit(0))) / others)


def earlier_values(archived: DataFrame, id_width: int, current_release: int = CURRENT_RELEASE) -> DataFrame:
    """Archived values of each county and measure as a list of (data_year, value), latest
    year first, each year from its latest release; values in hundredths."""
    rows = release_values(archived.sparkSession.createDataFrame([], _NO_RECORDS), archived, id_width, current_release)
    value = F.round(F.col("data_value") * 100).cast("long").alias("value")
    valid = rows.filter(F.col("data_value").between(0, 100) & F.col("data_year").isNotNull())
    by_year = valid.groupBy("county_fips", "measure_id", "data_year").agg(F.max(F.struct("release", value)).alias("newest"))
    years = F.collect_list(F.struct("data_year", F.col("newest.value").alias("value")))
    return by_year.groupBy("county_fips", "measure_id").agg(F.sort_array(years, asc=False).alias("earlier"))


_NO_RECORDS = "locationid string, measureid string, year string, stateabbr string, datavaluetypeid string, " \
              "data_value string, updated_at timestamp_ntz"


def estimate_missing_values(staged: DataFrame, archived: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH) -> DataFrame:
    """Every county with every measure: the observed value, an estimate of it from other
    records, and the observed value filled up with the estimate.

    The estimate takes the county's last two earlier values and moves each by the mean
    change of the other counties since that year. Without an earlier value it is the mean
    of the other counties in the state, or else in the nation. A county's own value
    of the current data year never enters: it is taken out of every mean, exactly, since
    sums are whole numbers. So estimates can also be held against observed values."""
    staged = store(staged.select("county_fips", "measure_id", "state_abbr", "data_year", "prevalence_pct"))
    # One row for each measure, of which there are a few dozen.
    measures = staged.groupBy("measure_id").agg(F.max("data_year").alias("latest_year")).sort("measure_id").collect()
    every = F.array(*[F.struct(F.lit(r["measure_id"]).alias("measure_id"), F.lit(r["latest_year"]).alias("latest_year"))
                      for r in measures])
    counties = staged.groupBy("county_fips").agg(F.max("state_abbr").alias("state_abbr"))
    observed = staged.select("county_fips", "measure_id", "data_year", "prevalence_pct")
    rows = (
        counties.select("county_fips", "state_abbr", F.inline(every))
        .join(observed, ["county_fips", "measure_id"], "left")
        .join(earlier_values(archived, id_width), ["county_fips", "measure_id"], "left")
        .withColumn("data_year", F.coalesce("data_year", "latest_year"))
        .withColumn("own", F.when(F.col("prevalence_pct").between(0, 100), (F.col("prevalence_pct") * 100).cast("long")))
        .withColumn("earlier", F.filter("earlier", lambda e: e["data_year"] < F.col("data_year")))
    )
    places = range(len(EARLIER_WEIGHTS))
    rows = store(rows.select(
        "county_fips", "measure_id", "state_abbr", "data_year", "prevalence_pct", "own",
        *[F.get("earlier", F.lit(i))[part].alias(f"{part}_{i}") for i in places for part in ("data_year", "value")],
    ))

    def change(since: str) -> Column:
        return F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), F.col("own") - F.col(since)))

    weighted, weights = F.lit(0.0), F.lit(0.0)
    result = rows
    for i, weight in enumerate(EARLIER_WEIGHTS):
        own_change = F.when(F.col("own").isNotNull() & F.col(f"value_{i}").isNotNull(), change(f"value_{i}"))
        keys = ["measure_id", "data_year", f"data_year_{i}"]
        changes = rows.filter(F.col(f"value_{i}").isNotNull()).groupBy(*keys).agg(
            F.coalesce(F.sum(own_change), F.lit(0)).alias(f"change_{i}"), F.count(own_change).alias(f"changed_{i}")
        )
        result = join_lookup(result, changes, keys, "left")
        moved = F.col(f"value_{i}") + F.coalesce(_mean_of_others(f"change_{i}", f"changed_{i}", own_change), F.lit(0))
        weighted = weighted + F.coalesce(moved * weight, F.lit(0.0))
        weights = weights + F.when(F.col(f"value_{i}").isNotNull(), weight).otherwise(0.0)

    for level, keys in {"state": ["measure_id", "state_abbr"], "nation": ["measure_id"]}.items():
        means = rows.groupBy(*keys).agg(
            F.coalesce(F.sum("own"), F.lit(0)).alias(f"{level}_sum"), F.count("own").alias(f"{level}_n")
        )
        result = join_lookup(result, means, keys, "left")
    estimate = F.coalesce(
        F.when(weights > 0, weighted / weights),
        *[_mean_of_others(f"{level}_sum", f"{level}_n", F.col("own")) for level in ("state", "nation")],
        F.lit(MIDDLE_OF_SCALE),
    )
    estimate = F.round(F.greatest(F.lit(0.0), F.least(F.lit(10000.0), estimate)) / 100, 2)
    return result.select(
        "county_fips", "measure_id", F.col("prevalence_pct").alias("observed_pct"), estimate.alias("estimated_pct"),
        F.coalesce(F.col("prevalence_pct").cast("double"), estimate).alias("filled_pct"),
    )
