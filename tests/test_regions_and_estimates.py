"""Regions of burdened counties, ranks as intervals, and estimates of missing values."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalgrid import jobs
from vitalgrid.operators import regions
from vitalgrid.operators.regions import connected_regions
from vitalgrid.plans import estimates, intervals
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources import landed


def regions_of(nodes, links):
    """Smallest connected node of each node, one link at a time."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_regions_of_long_chains_and_single_nodes(spark):
    rng = np.random.default_rng(3)
    nodes = {g: [f"{n:03}" for n in range(size)] for g, size in {"a": 150, "b": 80, "c": 1}.items()}
    order = rng.permutation(150)
    links = {"a": [(f"{x:03}", f"{y:03}") for x, y in zip(order, order[1:])],
             "b": [(f"{x:03}", f"{y:03}") for x, y in rng.integers(0, 80, (45, 2))], "c": []}
    both = [(g, *pair) for g, pairs in links.items() for a, b in pairs for pair in ((a, b), (b, a))]
    got = connected_regions(
        spark.createDataFrame([(g, n) for g, members in nodes.items() for n in members], "g string, n string"),
        spark.createDataFrame(both, "g string, n string, other string"), "g", "n").collect()
    assert len(got) == 231
    assert {(r["g"], r["n"]): r["region_id"] for r in got} == {
        (g, n): region for g in nodes for n, region in regions_of(nodes[g], links[g]).items()}


def test_nodes_that_are_settled_are_not_stored_again(spark, monkeypatch):
    stored, store = [], regions.store

    def noted(df):
        stored.append(store(df))
        return stored[-1]

    monkeypatch.setattr(regions, "store", noted)
    nodes = spark.range(200).selectExpr("'a' AS g", "format_string('%03d', id) AS n")
    links = spark.createDataFrame([("a", "007", "009"), ("a", "009", "008")], "g string, n string, other string")
    got = {r["n"]: r["region_id"] for r in connected_regions(nodes, links, "g", "n").collect()}
    assert len(got) == 200 and {n for n, region in got.items() if n != region} == {"008", "009"}
    assert got["008"] == got["009"] == "007"
    assert sum(df.count() for df in stored) < 20


def test_burden_regions_equal_brute_force(spark, sf001):
    m = CountyHealthModels(spark, sf001)
    got = {(r["measure_id"], r["county_fips"]): r for r in jobs.burden_regions(spark, sf001).collect()}
    place = F.col("geolocation.coordinates")
    points = {}
    for r in m.raw_measures.select("locationid", F.get(place, F.lit(0)).alias("lon"), F.get(place, F.lit(1)).alias("lat")
                                   ).dropna().distinct().collect():
        points[r["locationid"]] = min(points.get(r["locationid"], (999, 0)), (r["lon"], r["lat"]))
    staged = m.staged_measures.select("county_fips", "measure_id", "prevalence_pct", "total_population").collect()
    keys = sorted({r["county_fips"] for r in staged} & set(points))
    lon, lat = np.radians(np.array([points[k] for k in keys])).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = {k: [keys[j] for j in np.lexsort((np.arange(len(keys)), half[i])) if j != i][:8] for i, k in enumerate(keys)}
    seen = 0
    for measure in sorted({r["measure_id"] for r in staged})[::5]:
        rows = {r["county_fips"]: r for r in staged if r["measure_id"] == measure}
        values = np.array([np.inf if r["prevalence_pct"] is None else float(r["prevalence_pct"]) for r in rows.values()])

        def rank(value):
            tenths = Fraction(1000 * int((values < value).sum()), len(values) - 1)
            return int(tenths + Fraction(1, 2)) / 10

        burdened = {c: r for c, r in rows.items()
                    if c in near and r["prevalence_pct"] is not None and rank(float(r["prevalence_pct"])) >= 75}
        region = regions_of(burdened, [(a, b) for a in burdened for b in near[a] if b in burdened])
        assert {c for code, c in got if code == measure} == set(burdened)
        for county in burdened:
            members = [burdened[c] for c in burdened if region[c] == region[county]]
            people = [r["total_population"] for r in members if r["total_population"] is not None]
            mean = sum(Fraction(r["prevalence_pct"]) for r in members) / len(members)
            row = got[measure, county]
            assert (row["region_id"], row["region_counties"], row["region_population"]) == (
                region[county], len(members), sum(people) if people else None)
            assert row["region_avg_pct"] == int(mean * 100 + Fraction(1, 2)) / 100
            seen += 1
    assert seen > 500


def check_intervals(rows, staged, draws=4000):
    """Share of bounds that a simulation of all true values finds outside the allowed error."""
    rng, wrong, total = np.random.default_rng(8), 0, 0
    for measure in {r["measure_id"] for r in rows}:
        known = [r for r in staged if r["measure_id"] == measure]
        mean = np.array([float(r["prevalence_pct"]) for r in known])
        deviation = np.array([float(r["ci_high"] - r["ci_low"]) for r in known]) / 3.92
        lower = rng.normal(mean, deviation, (draws, len(known))).argsort(axis=1).argsort(axis=1)
        ranks = 100 * lower / max(len(known) - 1, 1)
        bounds = {r["county_fips"]: r for r in rows if r["measure_id"] == measure}
        assert set(bounds) == {r["county_fips"] for r in known}
        for i, r in enumerate(known):
            low, high = bounds[r["county_fips"]]["rank_low"], bounds[r["county_fips"]]["rank_high"]
            fits = ((ranks[:, i] < low - 1e-9).mean() <= 0.045 and (ranks[:, i] <= low + 1e-9).mean() >= 0.005
                    and (ranks[:, i] < high - 1e-9).mean() <= 0.995 and (ranks[:, i] <= high + 1e-9).mean() >= 0.955)
            wrong, total = wrong + (not fits), total + 1
    return wrong / total


def test_rank_intervals_agree_with_a_simulation(spark, sf0001):
    staged = CountyHealthModels(spark, sf0001).staged_measures
    got = jobs.county_rank_intervals(spark, sf0001).collect()
    known = staged.filter("prevalence_pct IS NOT NULL AND ci_low <= ci_high").collect()
    assert len(got) == len(known) and check_intervals(got, known) < 0.01
    again = intervals.county_rank_intervals(staged.orderBy(F.rand(4)).repartition(3)).collect()
    assert sorted(again) == sorted(got)


def test_rank_intervals_of_few_and_certain_values(spark):
    rows = [("1", "ONE", 5.0, 4.0, 6.0), ("1", "SURE", 5.0, 5.0, 5.0), ("2", "SURE", 7.0, 7.0, 7.0), ("3", "SURE", 9.0, 9.0, 9.0),
            ("4", "SURE", None, 1.0, 2.0), ("5", "SURE", 3.0, 4.0, 2.0), ("6", "SURE", 3.0, None, 2.0)]
    table = spark.createDataFrame(rows, "county_fips string, measure_id string, v double, l double, h double").select(
        "county_fips", "measure_id", *[F.col(c).cast("decimal(6,2)").alias(name) for c, name in
                                       {"v": "prevalence_pct", "l": "ci_low", "h": "ci_high"}.items()])
    got = {(r["measure_id"], r["county_fips"]): (r["rank_low"], r["rank_high"])
           for r in intervals.county_rank_intervals(table).collect()}
    assert got == {("ONE", "1"): (0, 0), ("SURE", "1"): (0, 0), ("SURE", "2"): (50, 50), ("SURE", "3"): (100, 100)}
    assert intervals.county_rank_intervals(table.limit(0)).isEmpty()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_estimates_are_better_than_repeating_the_earlier_value(spark, tables, request):
    folder = request.getfixturevalue(tables)
    m = CountyHealthModels(spark, folder)
    staged = {(r["county_fips"], r["measure_id"]): r for r in m.staged_measures.collect()}
    got = jobs.estimate_missing_values(spark, folder).collect()
    assert len(got) == len({c for c, _ in staged}) * len({code for _, code in staged})
    assert len({(r["county_fips"], r["measure_id"]) for r in got}) == len(got)
    latest = {}
    for r in landed.read_archived_releases(spark, folder).filter("datavaluetypeid = 'CrdPrv' AND locationid IS NOT NULL").collect():
        key = (r["locationid"].zfill(m.id_width), r["measureid"])
        try:
            value = (int(r["year"]), int(r["release"]), float(r["data_value"]))
        except (TypeError, ValueError):
            continue
        if key in staged and value[0] < staged[key]["data_year"]:
            latest[key] = max(latest.get(key, value), value)
    errors = []
    for r in got:
        key = (r["county_fips"], r["measure_id"])
        observed = staged[key]["prevalence_pct"] if key in staged else None
        assert r["observed_pct"] == observed and 0 <= r["estimated_pct"] <= 100
        assert r["filled_pct"] == (r["estimated_pct"] if observed is None else float(observed))
        if observed is not None and key in latest:
            errors.append([min(5, abs(float(observed) - x)) for x in (r["estimated_pct"], latest[key][2])])
    estimated, repeated = np.mean(errors, axis=0)
    assert len(errors) > 10_000 and estimated < 0.95 * repeated


def test_estimates_never_use_the_value_they_stand_for(spark):
    def estimated(own):
        current = [("1", "CHD", "AL", 2023, own), ("2", "CHD", "AL", 2023, 8.0), ("3", "CHD", "AL", 2023, 9.0),
                   ("4", "CHD", "GA", 2023, 5.5), ("1", "NEW", "AL", 2023, own), ("2", "COPD", "AL", 2023, 4.0)]
        archive = [("2024", "2022", "1", 6.0), ("2023", "2021", "1", 5.0), ("2024", "2022", "2", 7.0), ("2024", "2022", "3", 9.0),
                   ("2024", "2023", "1", 50.0)]
        staged = spark.createDataFrame(current, "county_fips string, measure_id string, state_abbr string, data_year int, v double")
        archived = spark.createDataFrame([(*r[:2], "AL", r[2], "CHD", "CrdPrv", str(r[3])) for r in archive],
                                         "release string, year string, stateabbr string, locationid string, measureid string, "
                                         "datavaluetypeid string, data_value string")
        table = estimates.estimate_missing_values(staged.withColumn("prevalence_pct", F.col("v").cast("decimal(6,2)")), archived, 1)
        return {(r["county_fips"], r["measure_id"]): r["estimated_pct"] for r in table.collect()}

    first = estimated(6.5)
    # county 1: 0.8 x (6 + the mean change of counties 2 and 3, which is 0.5) + 0.2 x 5
    assert first["1", "CHD"] == 6.2 and first["1", "NEW"] == 50 and first["3", "COPD"] == 4 and len(first) == 12
    for other in (99.0, None):
        again = estimated(other)
        assert all(again["1", code] == first["1", code] for code in ("CHD", "NEW"))
