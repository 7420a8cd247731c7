"""Landed API responses, repaired records, yearly releases, geography and peers by state."""

import json
import os
import tempfile
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag
from vitalgrid import __main__ as cli
from vitalgrid import jobs
from vitalgrid.plans import geography, ingest, insights, releases
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources import landed, schemas

# Made-up API responses that give no record, for one reason or another.
UNREADABLE = [None, "", '{"error":true}', "[1]", '["x"]', "[null]", '[{"year":"2023"},{"yea', '[["NAME"],["A"']


def test_no_record_in_any_page_fails(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame([("1", "[]"), ("2", None)], schemas.MEASURE_PAGES).write.parquet(
        f"{folder}/measure_pages_raw.parquet")
    with pytest.raises(ingest.NoRecordsError):
        jobs.ingest_measure_pages(spark, folder)


def test_timeseries_takes_each_year_from_its_newest_release(spark):
    # made-up archived records of one county, and one current record
    archived = spark.createDataFrame(
        [("2022", "2020", "AA", "1001", "CHD", "CrdPrv", "5.0"), ("2023", "2020", "AA", "1001", "CHD", "CrdPrv", "6.0"),
         ("2023", "2020", "AA", "1001", "CHD", "CrdPrv", "6.0"), ("2023", "2021", "AA", "01001", "CHD", "CrdPrv", None),
         ("2023", "2020", "AA", "01003", "CHD", "CrdPrv", "7.0"), ("2023", "2020", "US", "59", "CHD", "CrdPrv", "9.0"),
         ("2023", "2020", "AA", "01005", "CHD", "AgeAdjPrv", "9.0")], schemas.ARCHIVED_RECORDS)
    record = dict.fromkeys(schemas.MEASURE_RECORDS.names) | {
        "datavaluetypeid": "CrdPrv", "measureid": "CHD", "year": "2022", "stateabbr": "AA", "locationid": "01001",
        "data_value": "8.5"}
    current = spark.createDataFrame([record], schemas.MEASURE_RECORDS)
    rows = releases.build_metrics_timeseries(current, archived).orderBy("county_fips", "data_year").collect()
    got = [(r["county_fips"], r["data_year"], r["release"], r["prevalence_pct"] and float(r["prevalence_pct"]),
            float(r["national_pct_rank"]), r["change_pct_points"] and float(r["change_pct_points"])) for r in rows]
    assert got == [("01001", 2020, 2023, 6.0, 0.0, None), ("01001", 2021, 2023, None, 0.0, None),
                   ("01001", 2022, 2025, 8.5, 0.0, 2.5), ("01003", 2020, 2023, 7.0, 100.0, None)]


def test_trend_lines_equal_exact_least_squares(spark):
    series = {"01001": {2018: "5.0", 2019: "6.1", 2022: "7.3"}, "01003": {2018: "4.0", 2019: "4.0", 2021: "4.0"},
              "01005": {2020: "9.9", 2021: "8.0", 2022: "0.1", 2023: None}, "01007": {2020: "1.0", 2021: "2.0"},
              "01009": {2018: "15.0", 2019: "16.1", 2022: "17.3"}}
    rows = [(county, "CHD", year, value) for county, years in series.items() for year, value in years.items()]
    table = spark.createDataFrame(rows, "county_fips string, measure_id string, data_year int, value string").withColumn(
        "prevalence_pct", F.col("value").cast("decimal(6,2)"))
    got = {r["county_fips"]: r for r in releases.county_trend_lines(table).collect()}
    assert set(got) == {"01001", "01003", "01005", "01009"}

    def rounded(value):
        size = int(abs(value) * 1000 + Fraction(1, 2)) / 1000
        return -size if value < 0 else size

    for county, row in got.items():
        points = [(x, Fraction(y)) for x, y in series[county].items() if y]
        mx = Fraction(sum(x for x, _ in points), len(points))
        my = sum(y for _, y in points) / len(points)
        sxx, syy = sum((x - mx) ** 2 for x, _ in points), sum((y - my) ** 2 for _, y in points)
        sxy = sum((x - mx) * (y - my) for x, y in points)
        last = max(x for x, _ in points)
        assert row["n_years"] == len(points) and row["last_year"] == last
        assert row["slope_per_year"] == rounded(sxy / sxx)
        assert row["fitted_last_pct"] == rounded(my + sxy / sxx * (last - mx))
        assert row["r2"] == (rounded(sxy**2 / sxx / syy) if syy else None)
    assert {c: r["rise_rank"] for c, r in got.items()} == {"01001": 1, "01009": 1, "01003": 3, "01005": 4}


def test_hot_spots_equal_brute_force(spark, sf001):
    m = CountyHealthModels(spark, sf001)
    got = {r["county_fips"]: r for r in geography.geographic_hot_spots(m.raw_measures, m.staged_measures).filter(
        F.col("measure_id") == "OBESITY").collect()}
    place = F.col("geolocation.coordinates")
    points = {}
    for r in m.raw_measures.select("locationid", F.get(place, F.lit(0)).alias("lon"), F.get(place, F.lit(1)).alias("lat")
                                   ).dropna().distinct().collect():
        points[r["locationid"]] = min(points.get(r["locationid"], (999, 0)), (r["lon"], r["lat"]))
    staged = {r["county_fips"] for r in m.staged_measures.select("county_fips").distinct().collect()}
    keys = sorted(staged & set(points))
    values = {r["county_fips"]: r["prevalence_pct"] for r in
              m.staged_measures.filter("measure_id = 'OBESITY'").collect() if r["county_fips"] in points}
    assert set(got) == set(values)
    lon, lat = np.radians(np.array([points[k] for k in keys])).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    present = [Fraction(v) for v in values.values() if v is not None]
    nation = sum(present) / len(present)
    for i, key in enumerate(keys):
        if key not in got:
            continue
        near = [keys[j] for j in np.lexsort((np.arange(len(keys)), half[i])) if j != i][:8]
        around = [Fraction(values[k]) for k in near if values.get(k) is not None]
        row = got[key]
        assert row["neighbors_with_value"] == len(around)
        if around and row["prevalence_pct"] is not None:
            mean = sum(around) / len(around)
            assert row["neighbor_avg_pct"] == pytest.approx(float(mean), abs=0.00501)
            sides = ["high" if v > nation else "low" for v in (Fraction(row["prevalence_pct"]), mean)]
            assert row["pattern"] == "-".join(sides)
        else:
            assert row["pattern"] is None


def test_peers_within_state_equal_brute_force(spark, sf001):
    got = jobs.peer_counties_within_state(spark, sf001).toPandas()
    dims = ["DIABETES", "OBESITY", "BPHIGH", "CHD", "STROKE", "COPD", "CASTHMA", "DEPRESSION"]
    profiles = insights.county_measure_matrix(CountyHealthModels(spark, sf001).fact, dims).dropna().toPandas()
    expected = set()
    for _, state in profiles.groupby(profiles["county_fips"].str[:2]):
        keys, x = state["county_fips"].tolist(), state[dims].to_numpy(dtype=float)
        for i, key in enumerate(keys):
            distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            nearest = sorted((round(distance[j], 9), keys[j]) for j in range(len(keys)) if j != i)[:5]
            expected |= {(key, rank, peer) for rank, (_, peer) in enumerate(nearest, 1)}
    assert set(zip(got["county_fips"], got["peer_rank"], got["peer_fips"], strict=True)) == expected


def test_refresh_without_demographics(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="measures-")
    landed.read_measure_records(spark, sf0001).write.parquet(f"{folder}/places_raw.parquet")
    fact = jobs.refresh_measures_only(spark, folder)
    assert fact.count() == CountyHealthModels(spark, folder).staged_measures.count() > 0
    assert fact.filter("has_acs_data OR median_age IS NOT NULL OR population_size_category IS NOT NULL").isEmpty()
    status = [r["status"] for r in jobs.refresh_county_health(spark, folder).orderBy("position").collect()]
    assert status[:3] == ["ok", "ok", "failed"]  # the landed records hold repeats


def test_streaming_jobs_go_on_where_they_stopped(spark, sf0001):
    folder, root = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="streams-")
    for name in ("acs_detail_raw", "acs_profile_raw"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    first, second = landed.read_measure_records(spark, sf0001).randomSplit([0.5, 0.5], seed=3)
    for part in (first, second):
        part.write.mode("append").parquet(f"{folder}/places_raw.parquet")
        m = CountyHealthModels(spark, folder)
        for _ in range(2):  # the second call finds nothing new
            raw = jobs.stream_measure_records(spark, folder, root)
            staged = jobs.stream_latest_records(spark, folder, root)
            counts = jobs.stream_quality_counts(spark, folder, root)
        assert raw.count() == m.raw_measures.count() == counts.agg(F.sum("total_rows")).first()[0]
        assert_same_bag([tuple(r) for r in staged.collect()], [tuple(r) for r in m.staged_measures.collect()], "staged")
        fact = jobs.incremental_fact_refresh(spark, folder, root)
        assert_same_bag([tuple(r) for r in fact.collect()], [tuple(r) for r in m.fact.collect()], "fact")


def test_command_line_takes_parameters_and_reports_failures(spark, sf0001, capsys):
    assert cli.job_arguments(jobs.top_counties_by_measure, ["measure=CHD", "k=3"]) == {"measure": "CHD", "k": 3}
    with pytest.raises(SystemExit):
        cli.main(["measure_summary", sf0001, "--set", "k=3"])
    assert cli.main(["top_counties_by_measure", sf0001, "--set", "measure=CHD", "--set", "k=3"]) == 0
    assert cli.main(["validate_raw_inputs", sf0001]) == 1
    assert "no_duplicates" in capsys.readouterr().out
