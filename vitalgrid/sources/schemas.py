"""Explicit schemas of the landed inputs. Keys are read as text so that
leading zeros survive; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vitalgrid.domain import ACS_DETAIL_VARIABLES, ACS_PROFILE_VARIABLES

S = StringType()

# Names of the helper columns that the measures API adds start like this.
HELPER_PREFIX = "computed_region_"

GEOLOCATION = StructType([
    StructField("type", S),
    StructField("coordinates", ArrayType(DoubleType())),
])

# Measure records as landed from the measures API: every value is text.
MEASURE_RECORDS = StructType([
    StructField("year", S),
    StructField("stateabbr", S),
    StructField("statedesc", S),
    StructField("locationname", S),
    StructField("datasource", S),
    StructField("category", S),
    StructField("measure", S),
    StructField("data_value_unit", S),
    StructField("data_value_type", S),
    StructField("data_value", S),
    StructField("data_value_footnote_symbol", S),
    StructField("data_value_footnote", S),
    StructField("low_confidence_limit", S),
    StructField("high_confidence_limit", S),
    StructField("totalpopulation", S),
    StructField("totalpop18plus", S),
    StructField("locationid", S),
    StructField("categoryid", S),
    StructField("measureid", S),
    StructField("datavaluetypeid", S),
    StructField("short_question_text", S),
    StructField("geolocation", GEOLOCATION),
    StructField("computed_region_hx4k_9qpm", S),
    StructField("computed_region_w2ts_b7ne", S),
    StructField("updated_at", TimestampNTZType()),
])

# Census payloads: label, variables, then the two code pieces; all text.
ACS_DETAIL = StructType(
    [StructField("NAME", S)]
    + [StructField(code, S) for code in ACS_DETAIL_VARIABLES]
    + [StructField("state", S), StructField("county", S)]
)
ACS_PROFILE = StructType(
    [StructField("NAME", S)]
    + [StructField(code, S) for code in ACS_PROFILE_VARIABLES]
    + [StructField("state", S), StructField("county", S)]
)

# Measure records of earlier yearly releases, cut down to the fields that trends need.
ARCHIVED_RECORDS = StructType([
    StructField(name, S)
    for name in ["release", "year", "stateabbr", "locationid", "measureid", "datavaluetypeid", "data_value"]
])

# API responses landed as they came, as JSON text.
MEASURE_PAGES = StructType([StructField("page_id", S), StructField("body", S)])
CENSUS_RESPONSES = StructType([StructField("payload_id", S), StructField("endpoint", S), StructField("body", S)])

# Columns of the measure records parsed to numbers at ingest.
MEASURE_NUMERIC_FIELDS = [
    "data_value", "low_confidence_limit", "high_confidence_limit", "totalpopulation", "totalpop18plus",
]
