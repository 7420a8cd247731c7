"""Loading, extracts and the end-to-end refresh.

``refresh_county_health`` runs every stage in order, stops at the first
failure and reports each stage's status. Every write publishes a new table
version or replaces an extract folder, so rerunning after a stop at any
point leaves the same tables and files as one clean run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.operators.checks import enforce
from vitalgrid.operators.materialize import materialize
from vitalgrid.plans import ingest, marts, quality, repair, staging
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources.tables import default_root, publish_table, publish_view, write_csv, write_single_csv

log = logging.getLogger(__name__)

RAW_MEASURES_TABLE = "raw.measure_records"
QUARANTINED_MEASURES_TABLE = "raw.measure_records_quarantined"
UNREADABLE_PAGES_TABLE = "raw.measure_pages_unreadable"
UNREADABLE_CENSUS_TABLE = "raw.census_responses_unreadable"
RAW_DEMOGRAPHICS_TABLE = "raw.county_demographics"
QUARANTINED_DEMOGRAPHICS_TABLE = "raw.county_demographics_quarantined"
DIMENSION_TABLE = "marts.dim_county_demographics"
FACT_TABLE = "marts.fct_county_health_metrics"
TIMESERIES_TABLE = "marts.fct_county_health_metrics_timeseries"
DEMOGRAPHICS_HISTORY_TABLE = "marts.dim_county_demographics_history"
SUMMARY_TABLE = "marts.summary_cube"
AGE_ADJUSTED_FACT_TABLE = "marts.fct_county_health_metrics_age_adjusted"


def publish_fact(fact: DataFrame, name: str = FACT_TABLE, root: str | None = None) -> DataFrame:
    """Publish the fact partitioned by measure, so analyses of one measure
    read only its files; returns it with the fact's column order."""
    return publish_table(fact, name, root, partition_by=["measure_id"])


def ingest_table(df: DataFrame, name: str, profile, root: str | None = None) -> DataFrame:
    """Replace the raw table ``name`` and print the ``profile`` of what it holds."""
    table = publish_table(df, name, root)
    profile(table).show(truncate=False)
    return table


def report_checks(results: DataFrame) -> None:
    """Print every result of the input checks, then fail if a hard one did not pass."""
    results = materialize(results)
    results.show(results.count(), truncate=False)
    enforce(results, "validation")


LOAD_SCHEMA = "table_name string, source_rows bigint, loaded_rows bigint, matched boolean"


def load_raw_tables(measures: DataFrame, demographics: DataFrame | None, root: str | None = None) -> DataFrame:
    """Replace the raw tables with the ingested rows and reconcile counts.

    The measures are required; missing demographics give no row. A count
    mismatch is reported, not raised."""
    if measures is None:
        raise ValueError("the measures input is required")
    spark = measures.sparkSession
    rows = []
    for name, df in [(RAW_MEASURES_TABLE, measures), (RAW_DEMOGRAPHICS_TABLE, demographics)]:
        if df is None:
            continue
        source = df.count()
        loaded = publish_table(df, name, root).count()
        rows.append((name, source, loaded, source == loaded))
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def export_long_extracts(fact: DataFrame, dimension: DataFrame, out_dir: str) -> DataFrame:
    """Ordered CSV extracts of the fact (by county, measure) and the
    dimension (by county); returns the data rows written per extract."""
    spark = fact.sparkSession
    fact_rows = write_csv(fact, f"{out_dir.rstrip('/')}/fact", ["county_fips", "measure_id"])
    dim_rows = write_csv(dimension, f"{out_dir.rstrip('/')}/dimension", ["county_fips"])
    return spark.createDataFrame([("fact", fact_rows), ("dimension", dim_rows)], "extract string, rows_written bigint")


def write_wide_extract(wide: DataFrame, out_dir: str) -> int:
    """Write the wide dashboard extract as CSV ordered by county key."""
    return write_csv(wide, f"{out_dir.rstrip('/')}/county_health_wide", ["county_fips"])


def export_single_files(fact: DataFrame, dimension: DataFrame, wide: DataFrame, out_dir: str) -> DataFrame:
    """The three dashboard extracts as one plain CSV file each, as desktop tools import
    them; returns the records and columns of each file."""
    files = [
        ("fct_county_health_metrics.csv", fact, ["county_fips", "measure_id"]),
        ("dim_county_demographics.csv", dimension, ["county_fips"]),
        ("county_health_wide.csv", wide, ["county_fips"]),
    ]
    rows = [(name, write_single_csv(df, f"{out_dir.rstrip('/')}/{name}", order), len(df.columns)) for name, df, order in files]
    return fact.sparkSession.createDataFrame(rows, "file_name string, rows_written bigint, columns_written int")


def refresh_measures_only(measures: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH,
                          root: str | None = None) -> DataFrame:
    """Validate, load and build the fact from raw ``measures`` before any demographics
    have landed: its demographic columns are NULL. Fails after the report of the checks
    if a hard one did not pass. Every write replaces its table, so it can be rerun."""
    spark = measures.sparkSession
    report_checks(quality.validate_raw_inputs(spark, measures, None, id_width))
    load_raw_tables(measures, None, root).show(truncate=False)
    staged = staging.stage_measures(spark.table(RAW_MEASURES_TABLE))
    demographics = staging.stage_demographics(ingest.no_demographics(spark))
    enriched = marts.enrich_measures(staged, demographics)
    return publish_fact(marts.build_health_fact(enriched, marts.build_county_dimension(demographics)), FACT_TABLE, root)


def refresh_with_updates(measures: DataFrame, demographics: DataFrame, id_width: int = domain.DEFAULT_ID_WIDTH,
                         root: str | None = None) -> DataFrame:
    """Repair both raw inputs, validate and load them, and rebuild the marts and their
    CSV extracts under ``root``; returns the fact.

    ``measures`` holds all records, updates included, of which the latest stands. What the
    repair removes is kept with its reason. Fails after the report of the checks, and
    before any table that readers use is replaced, if a hard one did not pass. Nothing read
    here is written here, so a rerun after a stop gives the same tables."""
    root = (root or default_root(measures.sparkSession)).rstrip("/")
    measures, removed = repair.repair_measure_records(measures, id_width)
    publish_table(removed, QUARANTINED_MEASURES_TABLE, root)
    demographics, removed = repair.repair_demographics(demographics, id_width)
    publish_table(removed, QUARANTINED_DEMOGRAPHICS_TABLE, root)
    spark = measures.sparkSession
    report_checks(quality.validate_raw_inputs(spark, measures, demographics, id_width))
    load_raw_tables(measures, demographics, root).show(truncate=False)

    staged = staging.stage_demographics(spark.table(RAW_DEMOGRAPHICS_TABLE))
    enriched = marts.enrich_measures(staging.stage_measures(spark.table(RAW_MEASURES_TABLE)), staged)
    dimension = publish_table(marts.build_county_dimension(staged), DIMENSION_TABLE, root)
    rows = marts.build_health_fact(enriched, dimension)
    fact = publish_fact(rows, FACT_TABLE, root)
    # These rows still lie by county, as both extracts need them; the table's lie by measure.
    export_long_extracts(rows, dimension, f"{root}/extracts").show(truncate=False)
    write_wide_extract(marts.build_wide_extract(rows), f"{root}/extracts")
    return fact


STAGES = [
    "ingest_measure_records", "ingest_demographics", "validate_raw_inputs", "load_raw_tables", "stage_measures",
    "stage_demographics", "enrich_measures", "build_county_dimension", "build_health_fact", "run_model_tests",
    "export_long_extracts", "build_wide_extract",
]


def refresh_county_health(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole refresh; one status row per stage ('ok', 'failed' or
    'skipped'). A hard validation failure or a failed model test stops it; the
    reason is logged. Demographics that have not landed are left out."""
    root = (root or default_root(spark)).rstrip("/")
    m = CountyHealthModels(spark, data_dir)
    state: dict = {}

    def ingest_measures():
        ingest.require_rows(m.landed_measures, "measure records")
        state["raw_measures"] = ingest_table(m.raw_measures, RAW_MEASURES_TABLE, quality.profile_measure_records, root)

    def ingest_demo():
        state["raw_demographics"] = None
        if m.has_demographics:
            state["raw_demographics"] = ingest_table(
                m.raw_demographics, RAW_DEMOGRAPHICS_TABLE, quality.profile_demographics, root
            )

    def validate():
        report_checks(
            quality.validate_raw_inputs(spark, state["raw_measures"], state["raw_demographics"], m.id_width)
        )

    def load():
        load_raw_tables(state["raw_measures"], state["raw_demographics"], root).collect()

    def stage_m():
        publish_view(m.staged_measures, "stg_measures")

    def stage_d():
        publish_view(m.staged_demographics, "stg_demographics")

    def enrich():
        publish_view(m.enriched, "int_county_health_demographics")

    def dim():
        state["dim"] = publish_table(m.dimension, DIMENSION_TABLE, root)

    def fact():
        state["fact"] = publish_fact(m.fact, FACT_TABLE, root)

    def tests():
        results = quality.run_model_tests(m.staged_measures, m.staged_demographics, state["dim"], state["fact"])
        failed = results.filter(~F.col("passed")).count()
        if failed:
            raise RuntimeError(f"{failed} model tests failed")

    def export():
        export_long_extracts(state["fact"], state["dim"], f"{root}/extracts").collect()

    def wide():
        write_wide_extract(marts.build_wide_extract(state["fact"]), f"{root}/extracts")

    steps = [ingest_measures, ingest_demo, validate, load, stage_m, stage_d, enrich, dim, fact, tests, export, wide]
    statuses, stopped = [], False
    for pos, (name, step) in enumerate(zip(STAGES, steps), start=1):
        if stopped:
            statuses.append((pos, name, "skipped"))
            continue
        try:
            step()
            statuses.append((pos, name, "ok"))
        except Exception as error:
            log.error("stage %s failed: %s", name, error)
            statuses.append((pos, name, "failed"))
            stopped = True
    return spark.createDataFrame(statuses, "position int, stage string, status string")
