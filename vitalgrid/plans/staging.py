"""Staging: typed, renamed and deduplicated inputs of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.functions import decimal_or_null, is_national_id, round_to_int, split_label
from vitalgrid.operators.dedup import latest_per_key
from vitalgrid.operators.materialize import gather

STAGED_MEASURE_COLUMNS = [
    "county_fips", "county_name", "state_abbr", "state_name", "data_year", "measure_category", "category_id",
    "measure_name", "measure_id", "measure_short", "data_source", "prevalence_pct", "ci_low", "ci_high",
    "value_unit", "value_type_id", "total_population", "population_18_plus",
]


def drop_national_and_missing(raw: DataFrame, id_col: str = "locationid") -> DataFrame:
    """Drop rows without a location id and the national aggregate rows."""
    return raw.filter(F.col(id_col).isNotNull() & ~is_national_id(F.col(id_col)))


# Newest data year first, then the latest publication, then the greatest value.
# Copies that still differ (a field dropped in one delivery) are ordered by their
# other fields in the order of the staged columns. The greatest comes first and NULL last.
NEWEST_RECORD_ORDER = [
    "year", "updated_at", "data_value", "locationname", "stateabbr", "statedesc", "category", "categoryid", "measure",
    "short_question_text", "datasource", "low_confidence_limit", "high_confidence_limit", "data_value_unit",
    "datavaluetypeid", "totalpopulation", "totalpop18plus",
]


def newest_record_order():
    """``NEWEST_RECORD_ORDER`` as sort columns."""
    return [F.col(c).desc_nulls_last() for c in NEWEST_RECORD_ORDER]


def newest_record_order_sql() -> str:
    """``NEWEST_RECORD_ORDER`` as a SQL ORDER BY list."""
    return ", ".join(f"`{c}` DESC NULLS LAST" for c in NEWEST_RECORD_ORDER)


def type_measure_rows(rows: DataFrame) -> DataFrame:
    """Rename and type raw measure columns to the staged schema."""
    return rows.select(
        F.col("locationid").alias("county_fips"),
        F.col("locationname").alias("county_name"),
        F.col("stateabbr").alias("state_abbr"),
        F.col("statedesc").alias("state_name"),
        F.col("year").try_cast("int").alias("data_year"),
        F.col("category").alias("measure_category"),
        F.col("categoryid").alias("category_id"),
        F.col("measure").alias("measure_name"),
        F.col("measureid").alias("measure_id"),
        F.col("short_question_text").alias("measure_short"),
        F.col("datasource").alias("data_source"),
        decimal_or_null("data_value", 6, 2).alias("prevalence_pct"),
        decimal_or_null("low_confidence_limit", 6, 2).alias("ci_low"),
        decimal_or_null("high_confidence_limit", 6, 2).alias("ci_high"),
        F.col("data_value_unit").alias("value_unit"),
        F.col("datavaluetypeid").alias("value_type_id"),
        round_to_int("totalpopulation").alias("total_population"),
        round_to_int("totalpop18plus").alias("population_18_plus"),
    )


def stage_measures(raw: DataFrame) -> DataFrame:
    """Raw measures to staged measures: one row per (county, measure) holding
    its newest record, kept even when its value is NULL.

    The rows are gathered by county before they are compared. So no task sorts a whole
    input split, which unpacks to many times its size, and what joins or groups the
    result by county needs no further shuffle of it."""
    rows = gather(drop_national_and_missing(raw), "locationid")
    latest = latest_per_key(rows, ["locationid", "measureid"], newest_record_order())
    return type_measure_rows(latest)


STAGED_DEMOGRAPHIC_COLUMNS = [
    "county_fips", "county_name", "state_name", "state_fips", "county_fips_3", "acs_year", "total_population",
    "median_age", "median_household_income", "pct_below_poverty", "pct_uninsured", "pop_65_plus",
    "pct_65_plus", "pct_white", "pct_black", "pct_asian", "pct_hispanic", "pop_white_alone",
    "pop_black_alone", "pop_asian_alone", "pop_hispanic_latino",
]


def stage_demographics(raw: DataFrame) -> DataFrame:
    """Raw demographics to staged demographics, one row per input row: names
    split from the label, the survey year, integer counts and fixed-scale
    percentages (rounded half away from zero)."""
    def pct(c):
        return decimal_or_null(c, 5, 2).alias(c)

    return raw.select(
        F.col("fips").alias("county_fips"),
        split_label("NAME", 1).alias("county_name"),
        split_label("NAME", 2).alias("state_name"),
        F.col("state").alias("state_fips"),
        F.col("county").alias("county_fips_3"),
        F.lit(domain.ACS_YEAR).alias("acs_year"),
        round_to_int("total_population").alias("total_population"),
        decimal_or_null("median_age", 5, 1).alias("median_age"),
        round_to_int("median_household_income").alias("median_household_income"),
        pct("pct_below_poverty"),
        pct("pct_uninsured"),
        round_to_int("pop_65_plus").alias("pop_65_plus"),
        pct("pct_65_plus"),
        pct("pct_white"),
        pct("pct_black"),
        pct("pct_asian"),
        pct("pct_hispanic"),
        round_to_int("pop_white_alone").alias("pop_white_alone"),
        round_to_int("pop_black_alone").alias("pop_black_alone"),
        round_to_int("pop_asian_alone").alias("pop_asian_alone"),
        round_to_int("pop_hispanic_latino").alias("pop_hispanic_latino"),
    )
