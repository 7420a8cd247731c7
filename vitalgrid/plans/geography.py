"""Counties compared with those around them, across state borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions import rounded_mean
from vitalgrid.operators.materialize import store
from vitalgrid.operators.neighbors import nearest_neighbours
from vitalgrid.operators.ranking import with_percent_ranks
from vitalgrid.operators.regions import connected_regions

#: National percentile rank from which a county counts as burdened.
BURDENED_RANK = 75


def county_points(measures: DataFrame) -> DataFrame:
    """One complete point per county of the raw measures, as a vector of length 1 from
    the earth's centre; where deliveries differ, the smallest longitude, then latitude."""
    place = F.col("geolocation.coordinates")
    points = measures.select(
        F.col("locationid").alias("county_fips"), F.get(place, F.lit(0)).alias("lon"), F.get(place, F.lit(1)).alias("lat")
    ).dropna()
    chosen = points.groupBy("county_fips").agg(F.min(F.struct("lon", "lat")).alias("p"))
    lon, lat = F.radians("p.lon"), F.radians("p.lat")
    return chosen.select(
        "county_fips", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def located_counties(measures: DataFrame, rows: DataFrame) -> DataFrame:
    """Points of the counties in ``rows``; those without a complete point are missing."""
    return store(county_points(measures).join(rows.select("county_fips").distinct(), "county_fips", "left_semi"))


def geographic_hot_spots(measures: DataFrame, staged: DataFrame, k: int = 8) -> DataFrame:
    """Each county and measure beside the mean of its ``k`` nearest counties and the
    national mean, with a pattern such as ``high-low``.

    Straight distances between points on the sphere order neighbours as great-circle
    distances do. Counties without a complete point are left out of every mean.
    Means are compared by exact sums and rounded for output only."""
    rows = store(staged.select("county_fips", "measure_id", "prevalence_pct"))
    points = located_counties(measures, rows)
    rows = store(rows.join(points.select("county_fips"), "county_fips"))
    peers = nearest_neighbours(points, "county_fips", ["x", "y", "z"], k)

    def mean_of(by: list[str], name: str, table: DataFrame) -> DataFrame:
        return table.groupBy(*by).agg(
            F.count("prevalence_pct").alias(f"{name}_n"),
            F.sum("prevalence_pct").cast("decimal(20,2)").alias(f"{name}_sum"),
            rounded_mean("prevalence_pct").alias(f"{name}_avg_pct"),
        )

    of_peers = peers.select("county_fips", F.col("peer_county_fips").alias("peer")).join(
        rows.withColumnRenamed("county_fips", "peer"), "peer"
    )
    around = mean_of(["county_fips", "measure_id"], "neighbor", of_peers)
    nation = mean_of(["measure_id"], "national", rows)
    joined = rows.join(around, ["county_fips", "measure_id"], "left").join(nation, "measure_id", "left")

    def level(total, n):
        above = total * F.col("national_n") > F.col("national_sum") * n
        return F.when(above, "high").when(~above, "low")

    own = level(F.col("prevalence_pct"), F.lit(1))
    near = level(F.col("neighbor_sum"), F.col("neighbor_n"))
    return joined.select(
        "county_fips", "measure_id", "prevalence_pct",
        F.coalesce("neighbor_n", F.lit(0)).cast("long").alias("neighbors_with_value"),
        "neighbor_avg_pct", "national_avg_pct", F.concat(own, F.lit("-"), near).alias("pattern"),
    )


def burden_regions(measures: DataFrame, staged: DataFrame, k: int = 8, min_rank: int = BURDENED_RANK) -> DataFrame:
    """Regions of neighbouring counties that are burdened in the same measure, across
    state borders: one row per burdened county and measure, with its region.

    A county is burdened where its national percentile rank is ``min_rank`` or more.
    Two burdened counties touch if either is among the ``k`` nearest of the other;
    a region holds all counties that touch directly or through others, and is named
    after its smallest county. Counties without a complete point are left out, but
    they count in the ranks."""
    rows = store(staged.select("county_fips", "measure_id", "prevalence_pct", "total_population"))
    points = located_counties(measures, rows)
    peers = nearest_neighbours(points, "county_fips", ["x", "y", "z"], k)
    ranked = with_percent_ranks(rows, "prevalence_pct", {"national_pct_rank": ["measure_id"]})
    burdened = store(
        ranked.filter(F.col("prevalence_pct").isNotNull() & (F.col("national_pct_rank") >= min_rank))
        .join(points.select("county_fips"), "county_fips", "left_semi")
    )

    # Neighbours are paired once, with the measures of each side as a list, and not once for every measure.
    burdens = store(burdened.groupBy("county_fips").agg(F.collect_set("measure_id").alias("burdens")))
    touching = (
        peers.select("county_fips", F.col("peer_county_fips").alias("other"))
        .join(burdens, "county_fips")
        .join(burdens.select(F.col("county_fips").alias("other"), F.col("burdens").alias("_others")), "other")
        .select("county_fips", "other", F.explode(F.array_intersect("burdens", "_others")).alias("measure_id"))
    )
    regions = connected_regions(burdened.select("measure_id", "county_fips"), touching, "measure_id", "county_fips")

    placed = store(burdened.join(regions, ["measure_id", "county_fips"]))
    totals = placed.groupBy("measure_id", "region_id").agg(
        F.count(F.lit(1)).alias("region_counties"),
        F.sum(F.col("total_population").cast("long")).alias("region_population"),
        rounded_mean("prevalence_pct").alias("region_avg_pct"),
    )
    return placed.join(totals, ["measure_id", "region_id"]).select(
        "county_fips", "measure_id", "region_id", "region_counties", "region_population", "region_avg_pct"
    )
