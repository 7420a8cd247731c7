"""Deliveries of the two APIs: files, repairs, successive surveys and the refresh they start."""

import json
import os
import tempfile

import numpy as np
import pytest
from vitalgrid import jobs
from vitalgrid.plans import history, ingest
from vitalgrid.plans import refresh as R


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def demographics(spark, rows):
    """Raw demographics of made-up (fips, name, population, income)."""
    raw = ingest.no_demographics(spark)
    made = [dict.fromkeys(raw.columns) | {"fips": fips, "NAME": name, "total_population": size,
                                          "median_household_income": income, "pop_65_plus": 0.0}
            for fips, name, size, income in rows]
    return spark.createDataFrame(made, raw.schema)


def survey(spark, counties):
    """Staged demographics of made-up counties: fips to population."""
    schema = "county_fips string, county_name string, state_name string, total_population int, median_household_income int, " \
             "pct_uninsured decimal(5,2), pct_below_poverty decimal(5,2), pct_65_plus decimal(5,2)"
    return spark.createDataFrame([(fips, "A", None, size, None, None, None, None) for fips, size in counties.items()], schema)


def test_history_keeps_each_version_with_its_years(spark):
    surveys = {2020: {"1": 5, "2": 5, "3": 5, "4": None}, 2021: {"1": 5, "2": 6, "4": None, "5": 1},
               2022: {"1": 5, "2": 5, "3": 5, "5": 1}, 2024: {"1": 6, "2": 5, "3": 5, "5": 1}}
    table = None
    for year, counties in surveys.items():
        staged = survey(spark, counties)
        table = history.first_survey(staged, year) if table is None else history.add_survey(table, staged, year)
        again = history.add_survey(table, staged, year)
        assert rows_of(again) == rows_of(table)
    got = rows_of(table, "county_fips", "total_population", "valid_from", "valid_to", "is_current")
    assert got == sorted([
        ("1", 5, 2020, 2022, False), ("1", 6, 2024, None, True), ("2", 5, 2020, 2020, False), ("2", 6, 2021, 2021, False),
        ("2", 5, 2022, None, True), ("3", 5, 2020, 2020, False), ("3", 5, 2022, None, True), ("4", None, 2020, 2021, False),
        ("5", 1, 2021, None, True)], key=str)
    corrected = history.add_survey(table, survey(spark, {"1": 5}), 2024)
    assert rows_of(corrected.filter("is_current"), "county_fips", "valid_from") == [("1", 2020)]
    with pytest.raises(ValueError):
        history.add_survey(table, survey(spark, {"1": 5}), 2022)


def test_every_response_file_is_accounted_for(spark):
    folder = tempfile.mkdtemp(prefix="responses-")
    # made-up records and responses, some of them cut off on purpose
    record = {"year": "2023", "locationid": "1001", "measureid": "CHD", "datavaluetypeid": "CrdPrv", "data_value": "7.5"}
    files = {
        "measures/a.json": json.dumps([record, record | {"datavaluetypeid": "AgeAdjPrv"}], indent=1),
        "measures/day2/a.json": json.dumps([record | {"locationid": "1003"}]), "measures/b": "[]", "measures/c 1%.json": "",
        "measures/d 2.json": '[{"year": "20', "detail/x": '[["NAME","state","county"],\n["A County, B","1","1"],["C","1","3"]]',
        "detail/y": '[["NAME","state","county"]]', "profile/z": '{"error": "made up"}',
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    assert rows_of(jobs.ingest_landed_files(spark, folder)) == [
        ("detail", "empty", 1, 0), ("detail", "loaded", 1, 2), ("measures", "empty", 1, 0), ("measures", "loaded", 2, 3),
        ("measures", "unreadable", 2, 0), ("profile", "unreadable", 1, 0)]
    assert rows_of(spark.table(R.RAW_MEASURES_TABLE), "locationid", "data_value") == [("01001", 7.5), ("01003", 7.5)]
    assert rows_of(spark.table(R.RAW_DEMOGRAPHICS_TABLE), "fips") == [("01001",), ("01003",)]
    names = [r["file"].rsplit("/", 1)[1] for r in spark.table(R.UNREADABLE_PAGES_TABLE).collect()]
    assert sorted(names) == ["c%201%25.json", "d%202.json"]
