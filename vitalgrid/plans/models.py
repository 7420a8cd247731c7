"""The model chain from landed inputs to the marts, built lazily per run.

``CountyHealthModels`` wires ingest -> staging -> enrichment -> dimension ->
fact for one landed-data folder. Each model is built on first use and
reused by later ones, so a job that needs the fact and the dimension plans
the shared steps once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitalgrid import domain
from vitalgrid.operators.materialize import store
from vitalgrid.plans import ingest, marts, staging
from vitalgrid.sources import landed


class CountyHealthModels:
    """Lazily built models over the landed tables in ``data_dir``.

    ``value_type`` picks the estimate variant of the measure records (crude
    by default, or age-adjusted)."""

    def __init__(self, spark: SparkSession, data_dir: str, value_type: str = domain.CRUDE,
                 id_width: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.value_type = value_type
        self._id_width = id_width

    @cached_property
    def landed_measures(self) -> DataFrame:
        return landed.read_measure_records(self.spark, self.data_dir)

    @cached_property
    def id_width(self) -> int:
        return self._id_width or ingest.infer_id_width(self.landed_measures)

    @cached_property
    def raw_measures(self) -> DataFrame:
        return ingest.prepare_measure_records(self.landed_measures, self.id_width, self.value_type)

    @cached_property
    def has_demographics(self) -> bool:
        return landed.has_table(self.spark, self.data_dir, landed.DETAIL_TABLE) and landed.has_table(
            self.spark, self.data_dir, landed.PROFILE_TABLE
        )

    @cached_property
    def raw_demographics(self) -> DataFrame:
        """Raw demographics; no rows before any have landed."""
        if not self.has_demographics:
            return ingest.no_demographics(self.spark)
        detail = landed.read_demographic_detail(self.spark, self.data_dir)
        profile = landed.read_demographic_profile(self.spark, self.data_dir)
        return ingest.prepare_demographics(detail, profile, self.id_width)

    @cached_property
    def staged_measures(self) -> DataFrame:
        return staging.stage_measures(self.raw_measures)

    @cached_property
    def staged_demographics(self) -> DataFrame:
        return staging.stage_demographics(self.raw_demographics)

    @cached_property
    def enriched(self) -> DataFrame:
        return marts.enrich_measures(self.staged_measures, self.staged_demographics)

    @cached_property
    def dimension(self) -> DataFrame:
        return marts.build_county_dimension(self.staged_demographics)

    @cached_property
    def fact_by_county(self) -> DataFrame:
        """The fact as it is built, a county's rows together. What needs all of it in that
        order reads it here: sorting the stored fact by county again moves far more bytes."""
        return marts.build_health_fact(self.enriched, self.dimension)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact, stored by measure: an analysis of one measure reads only its files."""
        return store(self.fact_by_county, partition_by="measure_id")

    @cached_property
    def wide(self) -> DataFrame:
        return marts.build_wide_extract(self.fact_by_county)
