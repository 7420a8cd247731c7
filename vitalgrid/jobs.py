"""Job entry points: each takes a Spark session and the folder holding the
landed tables (``places_raw``, ``acs_detail_raw``, ``acs_profile_raw`` as
Parquet) and returns the job's result as a DataFrame.

Jobs rebuild the models they need from the landed data, so each one runs
over the whole input. Jobs that write (tables, extracts, streams) take an
output folder; by default a fresh folder under the session's warehouse.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.plans import analyses as A
from vitalgrid.plans import insights as I
from vitalgrid.plans import quality as Q
from vitalgrid.plans import deliveries, estimates, geography, history, ingest, intervals, releases, repair, scatter, staging, summary
from vitalgrid.plans import refresh as R
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources import landed, payloads
from vitalgrid.sources.tables import default_root, publish_table, publish_view


_MODELS: dict = {}


def _models(spark: SparkSession, data_dir: str, value_type: str = domain.CRUDE) -> CountyHealthModels:
    """The model chain of ``data_dir``, shared by the jobs of one session until
    a landed file changes, so that the marts are materialised once for each state
    of the input."""
    key = (id(spark), spark.sparkContext.applicationId, data_dir, value_type)
    state = _input_state(spark, data_dir)
    if key not in _MODELS or _MODELS[key][0] != state:
        _MODELS[key] = (state, CountyHealthModels(spark, data_dir, value_type))
    return _MODELS[key][1]


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """A digest of the landed files' paths, sizes and times; reads no content."""
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/*_raw.parquet")
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count(F.lit(1)), digest).first())


def forget_models() -> None:
    """Drop the shared models, to free what they hold."""
    _MODELS.clear()


def _out_dir(spark: SparkSession, out_dir: str | None, what: str) -> str:
    return out_dir or f"{default_root(spark)}/runs/{what}-{uuid.uuid4().hex[:12]}"


# -- ingest, staging and marts ------------------------------------------------


def ingest_measure_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed measure records -> raw measures (crude rows, parsed, padded), written as
    the raw measures table. Fails, and writes nothing, if no record has landed."""
    m = _models(spark, data_dir)
    ingest.require_rows(m.landed_measures, "measure records")
    return R.ingest_table(m.raw_measures, R.RAW_MEASURES_TABLE, Q.profile_measure_records, root)


def ingest_demographics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed census payloads -> raw demographics, written as their raw table."""
    m = _models(spark, data_dir)
    return R.ingest_table(m.raw_demographics, R.RAW_DEMOGRAPHICS_TABLE, Q.profile_demographics, root)


def ingest_measure_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """JSON pages of the measures API -> the raw measures table. Unreadable pages go to
    a table of their own; fails, and writes no measures, if no page holds a record."""
    return deliveries.load_measure_pages(landed.read_measure_page_texts(spark, data_dir), root)


def ingest_census_payloads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """JSON responses of both census endpoints -> the raw demographics table. Unreadable
    responses go to a table of their own."""
    return deliveries.load_census_responses(landed.read_census_response_texts(spark, data_dir), root)


def ingest_landed_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Both raw tables from the response files in the folders ``measures``, ``detail`` and
    ``profile`` of ``data_dir``, with an account of every file."""
    folders = [f"{data_dir.rstrip('/')}/{source}" for source in ("measures", "detail", "profile")]
    return deliveries.load_response_files(spark, *folders, root)


def repair_measure_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw measures without the records that fail a hard check, written as the raw
    measures table; the removed ones go to a table of their own with the reason."""
    m = _models(spark, data_dir)
    kept, removed = repair.repair_measure_records(m.raw_measures, m.id_width)
    publish_table(removed, R.QUARANTINED_MEASURES_TABLE, root)
    return publish_table(kept, R.RAW_MEASURES_TABLE, root)


def repair_demographics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw demographics with one valid row for each county, written as their raw table;
    the removed rows go to a table of their own with the reason."""
    m = _models(spark, data_dir)
    kept, removed = repair.repair_demographics(m.raw_demographics, m.id_width)
    publish_table(removed, R.QUARANTINED_DEMOGRAPHICS_TABLE, root)
    return publish_table(kept, R.RAW_DEMOGRAPHICS_TABLE, root)


def build_demographics_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each county's demographics in the landed survey and the one after it, with the years
    that each version held. Starts the history table afresh, then adds the later survey."""
    m = _models(spark, data_dir)
    responses = landed.read_census_response_texts(spark, data_dir)
    later, _ = deliveries.demographics_from_responses(responses, m.id_width)

    def survey(raw):
        return staging.stage_demographics(repair.repair_demographics(raw, m.id_width)[0])

    started = history.first_survey(survey(m.raw_demographics), domain.ACS_YEAR)
    stored = publish_table(started, R.DEMOGRAPHICS_HISTORY_TABLE, root)
    both = history.add_survey(stored, survey(later), domain.ACS_YEAR + 1)
    return publish_table(both, R.DEMOGRAPHICS_HISTORY_TABLE, root).select(*history.HISTORY_COLUMNS)


def refresh_with_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole refresh when a delivery arrives: its pages update the landed measures, its
    census responses replace the demographics. Returns the fact."""
    m = _models(spark, data_dir)
    root = root or _out_dir(spark, None, "refresh")
    records, bad_pages = payloads.read_measure_pages(landed.read_measure_page_texts(spark, data_dir))
    responses = landed.read_census_response_texts(spark, data_dir)
    demographics, bad_responses = deliveries.demographics_from_responses(responses, m.id_width)
    publish_table(bad_pages, R.UNREADABLE_PAGES_TABLE, root)
    publish_table(bad_responses, R.UNREADABLE_CENSUS_TABLE, root)
    measures = m.raw_measures.unionByName(ingest.prepare_measure_records(records, m.id_width))
    return R.refresh_with_updates(measures, demographics, m.id_width, root)


def refresh_measures_only(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The fact from repaired measures alone, before any demographics have landed."""
    repaired = repair_measure_records(spark, data_dir, root)
    return R.refresh_measures_only(repaired, _models(spark, data_dir).id_width, root)


def build_metrics_timeseries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The county x measure x year fact over all releases, written as its own mart."""
    m = _models(spark, data_dir)
    series = releases.build_metrics_timeseries(
        m.landed_measures, landed.read_archived_releases(spark, data_dir), m.id_width
    )
    return R.publish_fact(series, R.TIMESERIES_TABLE, root)


def county_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trend of each measure in each county, ranked by how fast it rises."""
    return releases.county_trend_lines(build_metrics_timeseries(spark, data_dir))


def geographic_hot_spots(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Each county and measure beside its nearest neighbours and the nation."""
    m = _models(spark, data_dir)
    return geography.geographic_hot_spots(m.raw_measures, m.staged_measures, k)


def burden_regions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Regions of neighbouring counties that are burdened in the same measure."""
    m = _models(spark, data_dir)
    return geography.burden_regions(m.raw_measures, m.staged_measures, k)


def county_rank_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ranks as intervals that reflect the confidence limits of all counties."""
    return intervals.county_rank_intervals(_models(spark, data_dir).staged_measures)


def estimate_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county with every measure, missing values filled up with estimates."""
    m = _models(spark, data_dir)
    return estimates.estimate_missing_values(m.staged_measures, landed.read_archived_releases(spark, data_dir), m.id_width)


def stage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged measures, published as the view ``stg_measures``."""
    return publish_view(_models(spark, data_dir).staged_measures, "stg_measures")


def stage_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged demographics, published as the view ``stg_demographics``."""
    return publish_view(_models(spark, data_dir).staged_demographics, "stg_demographics")


def enrich_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged measures with demographics, as ``int_county_health_demographics``."""
    return publish_view(_models(spark, data_dir).enriched, "int_county_health_demographics")


def build_county_dimension(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The county dimension, written as the mart table ``dim_county_demographics``."""
    return publish_table(_models(spark, data_dir).dimension, R.DIMENSION_TABLE, root)


def build_health_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The county x measure fact, written as ``fct_county_health_metrics``."""
    return R.publish_fact(_models(spark, data_dir).fact, R.FACT_TABLE, root)


def age_adjusted_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The fact built from age-adjusted estimates, written as its own mart."""
    return R.publish_fact(_models(spark, data_dir, domain.AGE_ADJUSTED).fact, R.AGE_ADJUSTED_FACT_TABLE, root)


def build_wide_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide dashboard extract, written as CSV; returns its rows."""
    out = _out_dir(spark, out_dir, "wide")
    R.write_wide_extract(_models(spark, data_dir).wide, out)
    return landed.read_text_csv(spark, f"{out}/county_health_wide", _models(spark, data_dir).wide.schema)


def load_raw_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the raw tables with the ingested inputs; reconcile counts."""
    m = _models(spark, data_dir)
    return R.load_raw_tables(m.raw_measures, m.raw_demographics if m.has_demographics else None, root)


def export_long_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered CSV extracts of the fact and the dimension."""
    m = _models(spark, data_dir)
    return R.export_long_extracts(m.fact_by_county, m.dimension, _out_dir(spark, out_dir, "extracts"))


def export_single_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact, the dimension and the wide extract as one CSV file each."""
    m = _models(spark, data_dir)
    return R.export_single_files(m.fact_by_county, m.dimension, m.wide, _out_dir(spark, out_dir, "files"))


def build_summary_cube(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summary of every measure at every level of the dashboards, written as its own mart."""
    return publish_table(summary.build_summary_cube(_fact(spark, data_dir)), R.SUMMARY_TABLE, root)


def release_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's county values beside those of its previous release."""
    m = _models(spark, data_dir)
    return releases.release_drift_report(m.landed_measures, landed.read_archived_releases(spark, data_dir), m.id_width)


def refresh_county_health(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole refresh, one status row per stage."""
    return R.refresh_county_health(spark, data_dir, root or _out_dir(spark, None, "refresh"))


# -- checks and reports -------------------------------------------------------


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    demo = m.raw_demographics if m.has_demographics else None
    return Q.validate_raw_inputs(spark, m.raw_measures, demo, m.id_width)


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return Q.run_model_tests(m.staged_measures, m.staged_demographics, m.dimension, m.fact)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    fact = m.fact
    return Q.layer_row_counts([
        ("landed", m.landed_measures), ("raw_measures", m.raw_measures), ("staged_measures", m.staged_measures),
        ("enriched", m.enriched), ("fact", fact), ("fact_with_demographics", A.with_demographics(fact)),
        ("landed_demographics", landed.read_demographic_detail(spark, data_dir)),
        ("raw_demographics", m.raw_demographics), ("dimension", m.dimension), ("wide_extract", m.wide),
    ])


def measure_catalog(spark, data_dir):
    return Q.measure_catalog(_models(spark, data_dir).raw_measures)


def duplicate_record_report(spark, data_dir):
    return Q.duplicate_record_report(_models(spark, data_dir).raw_measures)


def unmatched_county_keys(spark, data_dir):
    m = _models(spark, data_dir)
    return Q.unmatched_county_keys(m.raw_measures, m.raw_demographics)


def null_rate_report(spark, data_dir):
    m = _models(spark, data_dir)
    return Q.null_rate_report(m.raw_measures, m.raw_demographics)


def invalid_value_report(spark, data_dir):
    m = _models(spark, data_dir)
    return Q.invalid_value_report(m.raw_measures, m.raw_demographics, m.id_width)


def profile_measure_records(spark, data_dir):
    return Q.profile_measure_records(_models(spark, data_dir).raw_measures)


def profile_demographics(spark, data_dir):
    return Q.profile_demographics(_models(spark, data_dir).raw_demographics)


def measure_coverage_gaps(spark, data_dir):
    return Q.measure_coverage_gaps(_models(spark, data_dir).staged_measures)


def year_over_year_change(spark, data_dir):
    return Q.year_over_year_change(_models(spark, data_dir).raw_measures)


def crude_vs_age_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude and age-adjusted staged values side by side per county and measure."""
    crude = _models(spark, data_dir).staged_measures
    adjusted = _models(spark, data_dir, domain.AGE_ADJUSTED).staged_measures
    return A.crude_vs_age_adjusted(crude, adjusted)


def approx_measure_summary(spark, data_dir):
    return Q.approx_measure_summary(_models(spark, data_dir).fact)


def approx_state_quantiles(spark, data_dir):
    return Q.approx_state_quantiles(_models(spark, data_dir).fact)


def approx_profile_counts(spark, data_dir):
    return Q.approx_profile_counts(_models(spark, data_dir).raw_measures)


# -- analyses -----------------------------------------------------------------


def _fact(spark, data_dir):
    return _models(spark, data_dir).fact


def top_counties_by_measure(spark, data_dir, measure="DIABETES", k=25):
    return A.top_counties_by_measure(_fact(spark, data_dir), measure, k)


def composite_burden_ranking(spark, data_dir, k=50):
    return A.composite_burden_ranking(_fact(spark, data_dir), k)


def burden_index_by_state(spark, data_dir):
    return A.burden_index_by_state(_fact(spark, data_dir))


def state_measure_ranking(spark, data_dir, measure="DIABETES"):
    return A.state_measure_ranking(_fact(spark, data_dir), measure)


def state_ranking_all_measures(spark, data_dir):
    return A.state_ranking_all_measures(_fact(spark, data_dir))


def counties_in_state(spark, data_dir, measure="DIABETES", state="MS"):
    return A.counties_in_state(_fact(spark, data_dir), measure, state)


def high_burden_low_income(spark, data_dir, measure="DIABETES"):
    m = _models(spark, data_dir)
    return A.high_burden_by_income(m.fact, m.dimension, measure, 1)


def high_burden_high_income(spark, data_dir, measure="DIABETES"):
    return A.high_burden_high_income(_fact(spark, data_dir), measure)


def measure_summary(spark, data_dir):
    return A.measure_summary(_fact(spark, data_dir))


def top_counties_all_measures(spark, data_dir, k=25):
    return A.top_counties_all_measures(_fact(spark, data_dir), k)


def top_counties_per_state(spark, data_dir, k=5):
    return A.top_counties_per_state(_fact(spark, data_dir), k)


def uninsured_scatter(spark, data_dir, measure="DIABETES"):
    return A.uninsured_scatter(_fact(spark, data_dir), measure)


def scatter_density_cells(spark, data_dir):
    return scatter.scatter_density_cells(_fact(spark, data_dir))


def income_quartile_breakdown(spark, data_dir):
    return A.income_quartile_breakdown(_fact(spark, data_dir))


def segment_breakdown_all(spark, data_dir):
    return A.segment_breakdown_all(_fact(spark, data_dir))


def preventive_care_by_coverage(spark, data_dir):
    return A.preventive_care_by_coverage(_fact(spark, data_dir))


def double_burden_counties(spark, data_dir, measure="DIABETES"):
    return A.double_burden_counties(_fact(spark, data_dir), measure)


def composition_comparison(spark, data_dir):
    m = _models(spark, data_dir)
    return A.composition_comparison(m.fact, m.dimension)


def composition_profile_all_measures(spark, data_dir):
    m = _models(spark, data_dir)
    return A.composition_profile_all_measures(m.fact, m.dimension)


def size_tier_comparison(spark, data_dir):
    return A.size_tier_comparison(_fact(spark, data_dir))


def size_tier_profile_all_measures(spark, data_dir):
    return A.size_tier_profile_all_measures(_fact(spark, data_dir))


def social_risk_cluster(spark, data_dir, k=50):
    return A.social_risk_cluster(_fact(spark, data_dir), k)


def dental_diabetes_pairs(spark, data_dir):
    m = _models(spark, data_dir)
    return A.dental_diabetes_pairs(m.raw_measures, m.fact)


def state_outliers(spark, data_dir, measure="DIABETES", z=1.5):
    return A.state_outliers(_fact(spark, data_dir), measure, z)


def state_outliers_all_measures(spark, data_dir, z=1.5):
    return A.state_outliers_all_measures(_fact(spark, data_dir), z)


def state_disparity(spark, data_dir, measure="DIABETES"):
    return A.state_disparity(_fact(spark, data_dir), measure)


def state_disparity_all_measures(spark, data_dir):
    return A.state_disparity_all_measures(_fact(spark, data_dir))


def obesity_deciles(spark, data_dir, measure="OBESITY"):
    return A.obesity_deciles(_fact(spark, data_dir), measure)


def measure_deciles_all(spark, data_dir):
    return A.measure_deciles_all(_fact(spark, data_dir))


def cumulative_population_coverage(spark, data_dir, measure="DIABETES", k=100):
    return A.cumulative_population_coverage(_fact(spark, data_dir), measure, k)


def cumulative_coverage_all_measures(spark, data_dir):
    return A.cumulative_coverage_all_measures(_fact(spark, data_dir))


def smoothed_state_rank_curve(spark, data_dir, measure="DIABETES", state="TX"):
    return A.smoothed_state_rank_curve(_fact(spark, data_dir), measure, state)


def state_rank_curves_all_states(spark, data_dir):
    return A.state_rank_curves_all_states(_fact(spark, data_dir))


def cohort_summary(spark, data_dir, measure="DIABETES"):
    return I.cohort_summary(_fact(spark, data_dir), measure)


def quartile_gap(spark, data_dir, segment="income_quartile"):
    return I.quartile_gap(_fact(spark, data_dir), segment)


def quartile_gap_intervals(spark, data_dir):
    return intervals.quartile_gap_intervals(_fact(spark, data_dir))


def county_vs_benchmarks(spark, data_dir, county_fips=None):
    return I.county_vs_benchmarks(_fact(spark, data_dir), county_fips)


def significantly_high_counties(spark, data_dir):
    return I.significantly_high_counties(_fact(spark, data_dir))


def scatter_trend_line(spark, data_dir, measure="DIABETES", x="pct_uninsured"):
    return I.scatter_trend_line(_fact(spark, data_dir), measure, x)


def measure_correlation_matrix(spark, data_dir):
    return I.measure_correlation_matrix(_fact(spark, data_dir))


def demographic_regression(spark, data_dir):
    from vitalgrid.plans.modeling import demographic_regression as fit

    return fit(_fact(spark, data_dir))


def county_clusters(spark, data_dir, k=5):
    from vitalgrid.plans.modeling import county_clusters as cluster

    return cluster(_fact(spark, data_dir), k)


# -- streaming ----------------------------------------------------------------


def _stream_folder(spark: SparkSession, data_dir: str, what: str, root: str | None) -> str:
    """Where the stream ``what`` over ``data_dir`` keeps its table and its progress."""
    source = hashlib.blake2b(data_dir.rstrip("/").encode(), digest_size=8).hexdigest()
    return f"{(root or default_root(spark)).rstrip('/')}/streams/{what}_{source}"


def stream_measure_records(spark, data_dir, root=None):
    """Stream the landed measure records into a raw measures table. Like every stream
    here, it goes on where the last call over the same folder and ``root`` stopped."""
    from vitalgrid.streaming import records

    base = _stream_folder(spark, data_dir, "raw", root)
    return records.stream_measure_records(spark, data_dir, f"{base}/table", f"{base}/checkpoint",
                                          _models(spark, data_dir).id_width)


def stream_latest_records(spark, data_dir, root=None):
    """Stream the landed records into the staged table by keyed upsert."""
    from vitalgrid.streaming import records

    base = _stream_folder(spark, data_dir, "latest", root)
    table = "streams." + base.rsplit("/", 1)[1]
    return records.stream_latest_records(spark, data_dir, table, f"{base}/checkpoint", base,
                                         _models(spark, data_dir).id_width)


def stream_quality_counts(spark, data_dir, root=None):
    """Running per-measure quality counts of the streamed records."""
    from vitalgrid.streaming import records

    base = _stream_folder(spark, data_dir, "quality", root)
    return records.stream_quality_counts(spark, data_dir, f"{base}/counts", f"{base}/checkpoint",
                                         _models(spark, data_dir).id_width)


def incremental_fact_refresh(spark, data_dir, root=None):
    """Staged measures kept current by the upsert stream, then the fact refreshed from
    them into its own table; measures that did not change are kept as they are."""
    from vitalgrid.streaming import records

    m = _models(spark, data_dir)
    staged = stream_latest_records(spark, data_dir, root)
    base = _stream_folder(spark, data_dir, "fact", root)
    table = "streams." + base.rsplit("/", 1)[1]
    return records.incremental_fact_refresh(staged, m.staged_demographics, m.dimension, table, base)


def peer_counties(spark, data_dir, k=5):
    from vitalgrid.plans.modeling import peer_counties as peers

    return peers(_fact(spark, data_dir), k)


def peer_counties_within_state(spark, data_dir, k=5):
    from vitalgrid.plans.modeling import peer_counties as peers

    return peers(_fact(spark, data_dir), k, within_state=True)


def state_year_trend(spark, data_dir):
    """State means per measure and data year, for trend views."""
    return Q.state_year_trend(_models(spark, data_dir).raw_measures)
