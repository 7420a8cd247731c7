"""Readers of landed inputs.

Landed data arrives either as Parquet tables with text columns (the usual
form), as pages of JSON records from the measures API, or as JSON arrays of
arrays from the census API. All readers apply an explicit schema.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalgrid.sources import schemas

MEASURES_TABLE = "places_raw"
DETAIL_TABLE = "acs_detail_raw"
PROFILE_TABLE = "acs_profile_raw"
RELEASES_TABLE = "places_releases_raw"
MEASURE_PAGES_TABLE = "measure_pages_raw"
CENSUS_RESPONSES_TABLE = "census_payloads_raw"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one landed Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_measure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEASURES_TABLE, schemas.MEASURE_RECORDS)


def read_demographic_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DETAIL_TABLE, schemas.ACS_DETAIL)


def read_demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILE_TABLE, schemas.ACS_PROFILE)


def read_archived_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RELEASES_TABLE, schemas.ARCHIVED_RECORDS)


def read_measure_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEASURE_PAGES_TABLE, schemas.MEASURE_PAGES)


def read_census_response_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CENSUS_RESPONSES_TABLE, schemas.CENSUS_RESPONSES)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a landed table can be read (its files exist and have a schema)."""
    try:
        spark.read.parquet(table_path(data_dir, name)).schema
    except AnalysisException:
        return False
    return True


def read_record_pages(spark: SparkSession, path: str, schema: StructType = schemas.MEASURE_RECORDS) -> DataFrame:
    """Read pages of JSON records (one JSON array of objects per file).

    Pages are combined by field name; a key absent from a record is NULL.
    Every file is one page, so the scan parallelises across pages."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file at or below ``path`` as one row: its address (``file``) and its whole
    text (``body``). Small files share tasks.

    Spark's readers skip files without a byte, so these come from the listing that the
    reader has made."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = reader.select(F.input_file_name().alias("file"), F.col("content").cast("string").alias("body"))
    listed = spark.createDataFrame([(name,) for name in reader.inputFiles()], "file string")
    without_text = listed.join(files.select("file"), "file", "left_anti").withColumn("body", F.lit(""))
    return files.unionByName(without_text)


def read_header_arrays(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read census-style payloads: a JSON array of arrays whose first row is
    the header. Values are matched to ``columns`` by header name, so column
    order in the payload does not matter; absent names are NULL.

    Each file is parsed by one task (a payload is one JSON document)."""
    text = spark.read.text(path, wholetext=True)
    rows = text.select(F.from_json("value", "array<array<string>>").alias("a"))
    body = rows.select(
        F.col("a")[0].alias("header"),
        F.explode(F.slice("a", 2, F.lit(2**31 - 1))).alias("row"),
    )
    mapped = body.select(F.map_from_arrays("header", "row").alias("m"))
    return mapped.select(*[F.col("m")[c].alias(c) for c in columns])


def read_text_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV with a header, all columns as declared (keys as text, so
    leading zeros stay); callers cast values by name."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
