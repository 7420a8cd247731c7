"""Readers and writers: JSON record pages, census header arrays, CSV, tables."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from vitalgrid.sources import landed, schemas
from vitalgrid.sources.tables import publish_table, write_csv


def test_record_pages_combine_by_field_name(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # made-up API pages: the second page lacks a key and orders fields differently
    pages = [
        [{"locationid": "01001", "measureid": "DIABETES", "data_value": "12.3", "year": "2023"}],
        [{"year": "2022", "measureid": "OBESITY", "locationid": "01003"}],
    ]
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(page, fh)
    df = landed.read_record_pages(spark, folder)
    assert df.schema == schemas.MEASURE_RECORDS
    got = sorted((r["locationid"], r["measureid"], r["data_value"], r["year"]) for r in df.collect())
    assert got == [("01001", "DIABETES", "12.3", "2023"), ("01003", "OBESITY", None, "2022")]


def test_header_arrays_match_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="census-")
    # made-up census payload: header first, then rows of text (leading zeros kept)
    payload = [["NAME", "DP03_0099PE", "state", "county"],
               ["Áñez County, Test State", "12.5", "08", "001"],
               ["O'Neil Parish, Other State", "-888888888", "22", "013"]]
    with open(os.path.join(folder, "profile.json"), "w", encoding="utf-8") as fh:
        json.dump(payload, fh)
    df = landed.read_header_arrays(spark, folder, ["NAME", "state", "county", "DP03_0099PE", "ABSENT"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("O'Neil Parish, Other State", "22", "013", "-888888888", None),
                   ("Áñez County, Test State", "08", "001", "12.5", None)]


def test_csv_and_table_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(
        [("01001", "Small (25k–100k)", True, None), ("00002", 'Comma, "quoted"', False, 3),
         ("00003", " padded name ", None, 4)],
        "k string, label string, flag boolean, n int",
    )
    assert write_csv(df, f"{folder}/out", ["k"]) == 3
    back = landed.read_text_csv(spark, f"{folder}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    table = publish_table(df, "testdb.roundtrip", f"{folder}/tables")
    again = publish_table(df.filter(F.col("k") == "01001"), "testdb.roundtrip", f"{folder}/tables")
    # a reader holding the earlier version keeps seeing it whole; new readers see the new one
    assert table.count() == 3 and again.count() == 1 and spark.table("testdb.roundtrip").count() == 1
