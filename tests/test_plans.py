"""Physical plans of the data-sized models and analyses: no row-at-a-time
Python evaluation and no exchange that moves all rows to one partition."""

import contextlib
import io
import re

import pytest

from vitalgrid import jobs
from vitalgrid.operators.sequence import equal_count_buckets as buckets
from vitalgrid.plans import analyses as A
from vitalgrid.plans import insights as I
from vitalgrid.plans import estimates, marts, quality, refresh, summary
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources import landed


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def models(spark, sf0001):
    return CountyHealthModels(spark, sf0001)


CASES = {
    "staged measures": lambda m: m.staged_measures,
    "dimension": lambda m: m.dimension,
    "fact": lambda m: marts.build_health_fact(m.enriched, m.dimension),
    "wide extract": lambda m: m.wide,
    "rank curves of all states": lambda m: A.state_rank_curves_all_states(m.fact),
    "coverage of all measures": lambda m: A.cumulative_coverage_all_measures(m.fact),
    "deciles of all measures": lambda m: A.measure_deciles_all(m.fact),
    "top counties per state": lambda m: A.top_counties_per_state(m.fact),
    "outliers of all measures": lambda m: A.state_outliers_all_measures(m.fact),
    "benchmarks": lambda m: I.county_vs_benchmarks(m.fact),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_stays_distributed_and_in_the_jvm(models, name):
    plan = physical_plan(CASES[name](models))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_measure_reads_prune_partitions_and_columns(spark, sf0001, tmp_path):
    from vitalgrid import jobs

    fact = jobs.build_health_fact(spark, sf0001, str(tmp_path))
    plan = physical_plan(A.top_counties_by_measure(fact))
    assert "PartitionFilters: [isnotnull(measure_id" in plan and "DIABETES" in plan
    assert "PushedFilters: [IsNotNull(has_acs_data), EqualTo(has_acs_data,true)]" in plan
    assert "measure_name" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_jobs_of_one_measure_read_only_its_files(spark, sf0001):
    from vitalgrid import jobs

    for job in (jobs.top_counties_by_measure, jobs.counties_in_state, jobs.state_measure_ranking, jobs.uninsured_scatter):
        plan = physical_plan(job(spark, sf0001, measure="OBESITY"))
        assert "PartitionFilters: [isnotnull(measure_id" in plan and "= OBESITY)" in plan
        assert "measure_name" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_quantile_sketches_are_kept_by_measure_and_not_by_county(models):
    plan = physical_plan(quality.approx_measure_summary(models.fact))
    sketches = [part for part in plan.split("\n\n") if "Aggregate" in part and "percentile_approx(" in part]
    assert sketches and not any("county_fips" in part for part in sketches)


def nodes_above(plan: str, name: str) -> list[str]:
    """Names of the plan's nodes that the first node ``name`` sends its rows through."""
    above, deepest = [], None
    lines = [re.match(r"([\s:+|*-]*)(?:\(\d+\) )?(\w+)", line) for line in plan.split("\n\n")[0].splitlines()]
    for line in reversed(lines[: next(i for i, line in enumerate(lines) if line and line[2] == name) + 1]):
        if line and (deepest is None or len(line[1]) < deepest):
            deepest = len(line[1])
            above.append(line[2])
    return above[1:]


def stored_plans(module, monkeypatch, build) -> list[str]:
    """Plans of what ``build`` stores on its way through ``module``."""
    plans, store = [], module.store

    def noted(df, *args, **options):
        plans.append(physical_plan(df))
        return store(df, *args, **options)

    monkeypatch.setattr(module, "store", noted)
    build()
    return plans


def test_measures_are_shuffled_as_they_are_read(models):
    plan = physical_plan(models.staged_measures)
    assert "hashpartitioning(locationid" in plan and "Exchange" not in nodes_above(plan, "Window")
    before_shuffle = plan.split("\n\n")[0].split("Exchange")[1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_demographics_and_segments_join_measures_without_another_shuffle_of_these(spark, models, monkeypatch):
    dimension, enriched = models.dimension, models.enriched
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = stored_plans(marts, monkeypatch, lambda: marts.build_health_fact(enriched, dimension))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above = nodes_above(plans[0], "Window")
    assert above.count("SortMergeJoin") == 2 and "Exchange" not in above


def test_estimates_read_the_measures_once(spark, sf0001, models, monkeypatch):
    archived = landed.read_archived_releases(spark, sf0001)
    plans = stored_plans(estimates, monkeypatch, lambda: estimates.estimate_missing_values(models.staged_measures, archived, 5))
    assert len(re.findall(r"^\(\d+\) Window$", plans[0], re.M)) == 1
    assert not any("Window" in plan for plan in plans[1:])


def test_summary_sorts_the_counties_once(models):
    plan = physical_plan(summary.build_summary_cube(models.fact))
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.M)) == 1


def test_counties_of_segments_are_counted_without_sets(models):
    assert "distinct" not in physical_plan(A.segment_breakdown_all(models.fact))


def test_counties_of_composition_groups_are_counted_without_sets(models):
    assert "distinct" not in physical_plan(A.composition_profile_all_measures(models.fact, models.dimension))


def test_wide_rows_are_made_after_the_rows_of_a_county_are_together(models):
    plan = physical_plan(models.wide)
    shuffles = [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part)]
    assert len(shuffles) == 1 and "prevalence_pct" in shuffles[0] and "measure_id" in shuffles[0]


def test_coverage_gaps_shuffle_the_records_once(models):
    plan = physical_plan(quality.measure_coverage_gaps(models.staged_measures))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_deciles_order_different_values_and_not_counties(models, monkeypatch):
    given = []
    monkeypatch.setattr(A, "equal_count_buckets", lambda df, *args, **more: given.append(df) or buckets(df, *args, **more))
    A.measure_deciles_all(models.fact)
    (values,) = given
    assert "county_fips" not in values.columns
    assert values.count() == values.select("measure_id", "prevalence_pct").distinct().count()


def test_wide_extract_does_not_sort_the_fact_by_measure_first(spark, sf0001):
    models = CountyHealthModels(spark, sf0001)
    assert models.wide.count() > 0
    assert "fact" not in vars(models)


def test_long_extracts_do_not_sort_the_fact_by_measure_first(spark, sf0001, tmp_path):
    jobs.forget_models()
    jobs.export_long_extracts(spark, sf0001, str(tmp_path))
    assert "fact" not in vars(jobs._models(spark, sf0001))


def test_refresh_writes_its_extracts_from_rows_that_lie_by_county(spark, sf0001, tmp_path, monkeypatch):
    read = []
    for name in ("export_long_extracts", "write_wide_extract"):
        write = getattr(refresh, name)
        monkeypatch.setattr(refresh, name, lambda df, *rest, write=write: (read.extend(df.inputFiles()), write(df, *rest))[1])
    jobs.refresh_with_updates(spark, sf0001, str(tmp_path))
    assert read and not [file for file in read if "measure_id=" in file]
