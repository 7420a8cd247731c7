"""County demographics over successive surveys, each version with the years it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What makes a new version of a county when it changes.
ATTRIBUTES = [
    "county_name", "state_name", "total_population", "median_household_income", "pct_uninsured", "pct_below_poverty",
    "pct_65_plus",
]
HISTORY_COLUMNS = ["county_fips", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def first_survey(staged: DataFrame, year: int) -> DataFrame:
    """The history after one survey: one open version for each county of ``staged``."""
    return staged.select(
        "county_fips", *ATTRIBUTES, F.lit(year).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"),
        F.lit(True).alias("is_current"), F.lit(year).alias("last_survey"), F.lit(None).cast("int").alias("survey_before"),
    )


def add_survey(history: DataFrame, staged: DataFrame, year: int) -> DataFrame:
    """``history`` with the survey of ``year`` (staged demographics, one row for each county).

    A county whose attributes all stay equal keeps its version. Otherwise the version ends
    with the survey before, and the county begins a new one if the survey has it. The last
    survey can be added again, corrected or not: its versions are taken back first. An
    earlier one can't, and fails."""
    known = history.select("last_survey", "survey_before").first()
    if known is None:
        return first_survey(staged, year)
    last, before = known
    if year < last:
        raise ValueError(f"the history already reaches the survey of {last}, so {year} can't be added")
    if year == last:
        if before is None:
            return first_survey(staged, year)
        reopened = F.when(F.col("valid_to") != before, F.col("valid_to"))
        history = history.filter(F.col("valid_from") < year).withColumn("valid_to", reopened)
        last = before

    version = F.struct(*ATTRIBUTES)
    is_open = F.col("valid_to").isNull()
    held = history.filter(is_open).select("county_fips", version.alias("held"), F.col("valid_from").alias("since"))
    found = staged.select("county_fips", version.alias("found"))
    same = F.col("held").eqNullSafe(F.col("found"))

    def row(attributes, valid_from, valid_to):
        return F.struct(F.col(attributes).alias("version"), valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    old = F.when(F.col("held").isNotNull(), row("held", F.col("since"), F.when(~same, F.lit(last))))
    new = F.when(F.col("found").isNotNull() & ~same, row("found", F.lit(year), F.lit(None).cast("int")))
    versions = held.join(found, "county_fips", "full").select("county_fips", F.inline(F.array_compact(F.array(old, new))))
    versions = versions.select("county_fips", "version.*", "valid_from", "valid_to")
    closed = history.filter(~is_open).select("county_fips", *ATTRIBUTES, "valid_from", "valid_to")
    return versions.unionByName(closed).select(
        "*", F.col("valid_to").isNull().alias("is_current"), F.lit(year).alias("last_survey"),
        F.lit(last).alias("survey_before"),
    )
