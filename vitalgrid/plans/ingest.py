"""Ingest: landed records and payloads to the two raw tables.

* measure records: keep one estimate variant (crude by default), drop the API
  helper columns, parse the numeric fields and zero-fill location ids;
* census payloads: build the county key, attach the uninsured rate, rename
  the variable codes, mask suppression sentinels, and derive the 65-plus
  count and six population shares.

Both are single narrow passes (the demographic merge is one key join), so
they scale with the input and keep its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.functions import is_national_id, mask_sentinel, parse_double, share_pct, zero_fill
from vitalgrid.sources import landed, schemas
from vitalgrid.sources.schemas import HELPER_PREFIX, MEASURE_NUMERIC_FIELDS


class NoRecordsError(RuntimeError):
    """Raised when an ingest reads no record at all."""


def _width(codes: DataFrame, short_width: int) -> int:
    """Id width of a release by its ``code`` column: wide if most codes are longer
    than ``short_width``. Counts every row, but reads one column only."""
    wide, every = codes.agg(F.count_if(F.length("code") > short_width), F.count("code")).first()
    return domain.WIDE_ID_WIDTH if 2 * wide > every else domain.DEFAULT_ID_WIDTH


def infer_id_width(records: DataFrame) -> int:
    """Location id width of a release: 5 digits, or 9 when counties are too
    many for 3-digit county codes (ids longer than 5 characters)."""
    loc = F.trim(F.col("locationid"))
    codes = records.select(loc.alias("code")).filter(F.col("code").isNotNull() & ~is_national_id(F.col("code")))
    return _width(codes, domain.DEFAULT_ID_WIDTH)


def prepare_measure_records(
    records: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH, value_type: str = domain.CRUDE
) -> DataFrame:
    """Raw measure records to the raw measures table (lazy).

    Keeps rows whose ``datavaluetypeid`` is exactly ``value_type``, drops the
    API helper columns, parses the five numeric fields to doubles and the year
    to bigint, and zero-fills ``locationid`` to ``id_width``. Every kept row is
    kept once per input row; column order follows the input."""
    kept = records.filter(F.col("datavaluetypeid") == F.lit(value_type))
    cols = []
    for name in kept.columns:
        if name.startswith(HELPER_PREFIX):
            continue
        if name in MEASURE_NUMERIC_FIELDS:
            cols.append(parse_double(name).alias(name))
        elif name == "year":
            cols.append(F.trim(F.col("year")).try_cast("bigint").alias("year"))
        elif name == "locationid":
            cols.append(zero_fill(F.col("locationid"), id_width).alias("locationid"))
        else:
            cols.append(F.col(name))
    return kept.select(*cols)


def ingest_measure_records(
    spark: SparkSession, data_dir: str, id_width: int | None = None, value_type: str = domain.CRUDE
) -> DataFrame:
    """Read the landed measure records of ``data_dir`` and prepare them."""
    records = landed.read_measure_records(spark, data_dir)
    width = id_width or infer_id_width(records)
    return prepare_measure_records(records, width, value_type)


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when ``df`` holds no row (checked with a one-row probe)."""
    if not df.take(1):
        raise NoRecordsError(f"no {what} were read")


def county_key(state: str, county: str, id_width: int = domain.DEFAULT_ID_WIDTH):
    """Location id from the two census code pieces: state zero-filled to 2
    and county to ``id_width - 2`` digits, never truncated."""
    return F.concat(zero_fill(F.col(state), 2), zero_fill(F.col(county), id_width - 2))


def prepare_demographics(detail: DataFrame, profile: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH) -> DataFrame:
    """Census payloads to the raw demographics table (lazy).

    One row per detail row; the uninsured rate comes from the profile by a
    left join on the county key (a key repeated in the profile repeats the
    row). Values are parsed, sentinels masked, the twelve 65-plus age counts
    summed with NULL as 0, and the shares computed as 100 x part / whole,
    rounded half to even at 2 decimals (NULL for a zero or missing whole)."""
    d = detail.select(
        county_key("state", "county", id_width).alias("fips"),
        "NAME",
        "state",
        "county",
        *[mask_sentinel(code).alias(name) for code, name in domain.ACS_DETAIL_VARIABLES.items()],
    )
    (code, name), = domain.ACS_PROFILE_VARIABLES.items()
    p = profile.select(
        county_key("state", "county", id_width).alias("_pfips"), mask_sentinel(code).alias(name)
    )
    merged = d.join(p, d["fips"] == p["_pfips"], "left").drop("_pfips")
    pop65 = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in domain.AGE_65_PLUS_COLUMNS), F.lit(0.0))
    merged = merged.withColumn("pop_65_plus", pop65)
    shares = {
        "pct_65_plus": share_pct("pop_65_plus", "total_population"),
        "pct_below_poverty": share_pct("pop_below_poverty", "poverty_universe"),
        "pct_white": share_pct("pop_white_alone", "total_population"),
        "pct_black": share_pct("pop_black_alone", "total_population"),
        "pct_asian": share_pct("pop_asian_alone", "total_population"),
        "pct_hispanic": share_pct("pop_hispanic_latino", "total_population"),
    }
    merged = merged.withColumns(shares)
    front = [
        "fips", "NAME", "state", "county", "total_population", "median_age", "median_household_income",
        "pct_uninsured", "pct_65_plus", "pct_below_poverty", "pct_white", "pct_black", "pct_asian",
        "pct_hispanic",
    ]
    rest = [c for c in merged.columns if c not in front and c != "pop_65_plus"] + ["pop_65_plus"]
    return merged.select(*front, *rest)


def no_demographics(spark: SparkSession) -> DataFrame:
    """The raw demographics table without a row."""
    return prepare_demographics(
        spark.createDataFrame([], schemas.ACS_DETAIL), spark.createDataFrame([], schemas.ACS_PROFILE)
    )


def detail_id_width(detail: DataFrame) -> int:
    """Id width implied by the census county codes (3 or 7 digits)."""
    codes = detail.select(F.trim(F.col("county")).alias("code")).filter(F.col("code").isNotNull())
    return _width(codes, 3)


def ingest_demographics(spark: SparkSession, data_dir: str, id_width: int | None = None) -> DataFrame:
    """Read both landed census payloads of ``data_dir`` and prepare them."""
    detail = landed.read_demographic_detail(spark, data_dir)
    profile = landed.read_demographic_profile(spark, data_dir)
    width = id_width or detail_id_width(detail)
    return prepare_demographics(detail, profile, width)
