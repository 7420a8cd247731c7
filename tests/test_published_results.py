"""Dashboard files, the summary table, drift between releases and refreshes after new demographics."""

import csv
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from vitalgrid import jobs
from vitalgrid.plans import quality, releases, staging, summary
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources.tables import write_single_csv


def test_each_extract_is_one_plain_file(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="single-files-")
    for _ in range(2):  # the second run replaces the files
        got = {r.file_name: r for r in jobs.export_single_files(spark, sf0001, folder).collect()}
        assert set(os.listdir(folder)) == set(got) and len(got) == 3
    m = CountyHealthModels(spark, sf0001)
    for name, df in [("fct_county_health_metrics.csv", m.fact), ("dim_county_demographics.csv", m.dimension)]:
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == df.columns and len(rows) == got[name].rows_written == df.count()
        keys = [row[: 1 if name.startswith("dim") else 2] for row in [[r[header.index("county_fips")], r[header.index("measure_id")] if "measure_id" in header else ""] for r in rows]]
        assert keys == sorted(keys)


def test_single_file_keeps_text_and_line_breaks(spark):
    path = tempfile.mkdtemp(prefix="single-file-") + "/out.csv"
    rows = [(2, ' a "quoted", value '), (1, "two\nlines"), (3, None)]
    assert write_single_csv(spark.createDataFrame(rows, "id int, name string").repartition(3), path, ["id"]) == 3
    with open(path, encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [["id", "name"], ["1", "two\nlines"], ["2", ' a "quoted", value '], ["3", ""]]


def test_single_file_is_sorted_in_many_tasks(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    coalesce = frame.coalesce

    def noted(df, count):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return coalesce(df, count)

    monkeypatch.setattr(frame, "coalesce", noted)
    path = tempfile.mkdtemp(prefix="single-file-") + "/out.csv"
    mixed_up = spark.range(5000).selectExpr("pmod(id * 7, 5000) AS id").repartition(6)
    assert write_single_csv(mixed_up, path, ["id"]) == 5000
    with open(path, encoding="utf-8") as file:
        assert [int(line) for line in list(file)[1:]] == list(range(5000))
    (plan,) = plans
    assert "InMemoryTableScan" in plan.split("Sort")[0]


def test_every_level_of_the_summary_adds_up(spark, sf001):
    cube = summary.build_summary_cube(CountyHealthModels(spark, sf001).fact)
    totals = cube.groupBy("measure_id", "level").agg(F.sum("value_count").alias("n"), F.sum("sum_pct").alias("s"))
    same = totals.groupBy("measure_id").agg(F.count_distinct("n", "s").alias("different"), F.count("level").alias("levels"))
    assert {(r.different, r.levels) for r in same.collect()} == {(1, 8)}


def test_drift_equals_comparing_all_county_values(spark, sf0001):
    m = CountyHealthModels(spark, sf0001)
    archived = spark.read.parquet(f"{sf0001}/places_releases_raw.parquet")
    rows = releases.release_values(m.landed_measures, archived, m.id_width, 2025).toPandas()
    order = ["data_year", "updated_at", "data_value"]
    newest = rows.sort_values(order, ascending=False, na_position="last").drop_duplicates(["county_fips", "measure_id", "release"])
    values = newest.dropna(subset=["data_value"])
    got = {(r.measure_id, r.release): r for r in jobs.release_drift_report(spark, sf0001).collect()}
    expected = 0
    for measure, all_releases in values.groupby("measure_id"):
        held = {r: g.set_index("county_fips").data_value for r, g in all_releases.groupby("release")}
        for before, release in zip(sorted(held), sorted(held)[1:]):
            a, b, r = held[release], held[before], got[measure, release]
            points = np.union1d(a, b)
            gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in points)
            assert (r.previous_release, r.counties, r.previous_counties) == (before, len(a), len(b))
            assert r.common_counties == len(a.index.intersection(b.index))
            assert abs(r.distance - gap) < 1e-9 and abs(r.median_change - (a.median() - b.median())) < 0.0051
            assert r.moved == (gap > 1.36 * ((len(a) + len(b)) / (len(a) * len(b))) ** 0.5)
            expected += 1
    assert len(got) == expected > 0


def test_copies_that_tie_keep_the_greatest_in_column_order(spark, sf0001):
    row = CountyHealthModels(spark, sf0001).raw_measures.filter("locationid IS NOT NULL").limit(1)
    low, high = (row.withColumns({"locationname": F.lit(name), "totalpopulation": F.lit(people).cast("double")})
                 for name, people in [("Adams", 900.0), ("Brown", 5.0)])
    assert [r.county_name for r in staging.stage_measures(low.unionByName(high)).collect()] == ["Brown"]


def test_a_line_break_is_no_part_of_a_key(spark, sf0001):
    raw = CountyHealthModels(spark, sf0001).raw_measures.limit(5).withColumn("locationid", F.lit("01001\n"))
    found = {(r.check, r.column): r for r in quality.validate_raw_inputs(spark, raw, None).collect()}
    assert found["key_digits", "locationid"].observed == "5" and not found["key_digits", "locationid"].passed
