"""Job-level behaviour: ingest rules, suites, extracts, streaming restarts
and the laws of the statistical models."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from vitalgrid import jobs
from vitalgrid.plans import ingest, insights, modeling, quality
from vitalgrid.plans.models import CountyHealthModels
from vitalgrid.sources import landed, schemas


def test_ingest_parses_pads_and_keeps_repeats(spark):
    # made-up measure records covering dirty values, lost zeros and a repeat
    base = {c.name: None for c in schemas.MEASURE_RECORDS.fields}
    rows = []
    for loc, val, pop, vtype in [("1001", " 12.3 ", "12345.0", "CrdPrv"), ("1001", " 12.3 ", "12345.0", "CrdPrv"),
                                 ("01003", "**", None, "CrdPrv"), ("123456", "", "7", "CrdPrv"),
                                 (None, "101.5", "8", "CrdPrv"), ("01005", "9.9", "9", "AgeAdjPrv")]:
        r = dict(base, locationid=loc, data_value=val, totalpopulation=pop, datavaluetypeid=vtype, year="2023",
                 measureid="DIABETES", computed_region_hx4k_9qpm="1")
        rows.append(r)
    df = spark.createDataFrame(rows, schemas.MEASURE_RECORDS)
    out = ingest.prepare_measure_records(df, 5)
    assert "computed_region_hx4k_9qpm" not in out.columns and "updated_at" in out.columns
    got = sorted((r["locationid"] or "", r["data_value"], r["totalpopulation"]) for r in out.collect())
    assert got == [("", 101.5, 8.0), ("01001", 12.3, 12345.0), ("01001", 12.3, 12345.0), ("01003", None, None),
                   ("123456", None, 7.0)]


def test_demographic_shares_round_half_even_and_mask_sentinels(spark):
    detail_cols = [f.name for f in schemas.ACS_DETAIL.fields]
    row = {c: "0" for c in detail_cols}
    # made-up payload row: 1.015 % share (rounds to 1.01 on the double), masked income, lost zeros
    row.update(NAME="Test County, Test State", state="8", county="1", B01003_001E="20000",
               B02001_002E="203", B19013_001E="-666666666", B17001_001E="0", B17001_002E="0")
    detail = spark.createDataFrame([row], schemas.ACS_DETAIL)
    profile = spark.createDataFrame([("Test County, Test State", "12.5", "08", "001")], schemas.ACS_PROFILE)
    out = ingest.prepare_demographics(detail, profile, 5).first()
    assert out["fips"] == "08001"
    assert out["median_household_income"] is None
    assert out["pct_white"] == 1.01
    assert out["pct_below_poverty"] is None
    assert out["pct_uninsured"] == 12.5


def test_validation_suite_reports_every_check(spark, sf001):
    df = jobs.validate_raw_inputs(spark, sf001)
    rows = {(r["check"], r["column"]): r for r in df.collect()}
    assert len(rows) == df.count() == 33
    assert not rows[("no_duplicates", "locationid,measureid,year")]["passed"]
    assert not rows[("in_range", "data_value")]["passed"]
    assert rows[("exists", "P")]["passed"]


def test_model_tests_and_refresh_stop_at_validation(spark, sf0001):
    results = jobs.run_model_tests(spark, sf0001).collect()
    assert len(results) == 34
    status = jobs.refresh_county_health(spark, sf0001).orderBy("position").collect()
    assert [r["status"] for r in status][:3] == ["ok", "ok", "failed"]
    assert all(r["status"] == "skipped" for r in status[3:])


def test_extracts_round_trip_keep_zeros_and_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="extracts-")
    counts = {r["extract"]: r["rows_written"] for r in jobs.export_long_extracts(spark, sf0001, out).collect()}
    m = CountyHealthModels(spark, sf0001)
    assert counts == {"fact": m.fact.count(), "dimension": m.dimension.count()}
    parts = sorted(p for p in os.listdir(f"{out}/fact") if p.endswith(".csv"))
    keys = []
    for p in parts:
        with open(f"{out}/fact/{p}", encoding="utf-8") as fh:
            lines = fh.read().splitlines()[1:]
        keys += [tuple(line.split(",")[:2]) for line in lines]
    assert keys == sorted(keys) and all(len(k[0]) == 5 for k in keys)


def _land_pages(data_dir, source, cuts):
    """Split the landed record file into consecutive pages (new files)."""
    table = pq.read_table(os.path.join(data_dir, "places_raw.parquet"))
    os.makedirs(source, exist_ok=True)
    bounds = [0, *[int(table.num_rows * c) for c in cuts], table.num_rows]
    return [table.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_county_clusters_are_a_fixed_point(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = jobs.county_clusters(spark, data_dir).toPandas()
    fact = CountyHealthModels(spark, data_dir).fact
    dims = ["DIABETES", "OBESITY", "BPHIGH", "CHD", "STROKE", "COPD", "CASTHMA", "DEPRESSION"]
    prof = insights.county_measure_matrix(fact, dims).dropna().toPandas().merge(out, on="county_fips")
    centres = out.groupby("cluster")[[f"c_{d.lower()}" for d in dims]].first()
    for c, grp in prof.groupby("cluster"):
        assert np.allclose(grp[dims].mean().to_numpy(), centres.loc[c].to_numpy(), atol=1e-9)
    x = prof[dims].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [list(centres.index).index(c) for c in prof["cluster"]]]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_regression_matches_numpy_least_squares(spark, sf001):
    got = jobs.demographic_regression(spark, sf001).toPandas()
    fact = CountyHealthModels(spark, sf001).fact.filter(F.col("has_acs_data"))
    cols = ["prevalence_pct", *modeling.REGRESSORS]
    pdf = fact.filter(F.col("measure_id") == "DIABETES").select(*cols).dropna().toPandas().astype(float)
    x = np.column_stack([np.ones(len(pdf)), pdf[modeling.REGRESSORS].to_numpy()])
    b, *_ = np.linalg.lstsq(x, pdf["prevalence_pct"].to_numpy(), rcond=None)
    mine = got[got.measure_id == "DIABETES"].set_index("term").loc[modeling.TERMS, "coefficient"].to_numpy()
    assert np.allclose(mine, b, rtol=1e-6, atol=1e-9)


def test_correlations_match_pairwise_complete_pandas(spark, sf001):
    got = {(r["measure_a"], r["measure_b"]): r for r in jobs.measure_correlation_matrix(spark, sf001).collect()}
    fact = CountyHealthModels(spark, sf001).fact
    wide = insights.county_measure_matrix(fact, ["DIABETES", "OBESITY", "DENTAL"]).toPandas()
    for a, b in [("DIABETES", "OBESITY"), ("DENTAL", "DIABETES")]:
        both = wide[[a, b]].dropna()
        assert got[(a, b)]["n"] == len(both)
        assert got[(a, b)]["r"] == pytest.approx(both[a].corr(both[b]), rel=1e-9)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r["measure_id"]: r for r in jobs.approx_measure_summary(spark, sf001).collect()}
    fact = CountyHealthModels(spark, sf001).fact.filter(F.col("has_acs_data") & (F.col("measure_id") == "OBESITY"))
    vals = np.sort(np.array([float(r[0]) for r in fact.select("prevalence_pct").dropna().collect()]))
    n = len(vals)
    for p, col in [(0.1, "p10_pct"), (0.5, "median_pct"), (0.9, "p90_pct")]:
        v = got["OBESITY"][col]
        assert (vals < v).sum() <= p * n + 0.01 * n and (vals <= v).sum() >= p * n - 0.01 * n


def test_profiles_and_reports_run_on_odd_rows(spark, odd):
    assert quality.profile_measure_records(CountyHealthModels(spark, odd).raw_measures).count() == 1
    dup = jobs.duplicate_record_report(spark, odd)
    assert dup.filter(F.col("row_count") < 2).count() == 0
    nulls = jobs.null_rate_report(spark, odd)
    assert nulls.filter(F.col("null_rows") > F.col("total_rows")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peer_counties_exact_and_symmetric(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = jobs.peer_counties(spark, data_dir).toPandas()
    fact = CountyHealthModels(spark, data_dir).fact
    dims = ["DIABETES", "OBESITY", "BPHIGH", "CHD", "STROKE", "COPD", "CASTHMA", "DEPRESSION"]
    prof = insights.county_measure_matrix(fact, dims).dropna().toPandas().sort_values("county_fips")
    keys = prof["county_fips"].tolist()
    x = np.rint(prof[dims].to_numpy() * 100)  # whole hundredths, so that equal distances are equal
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    assert (got["county_fips"] != got["peer_fips"]).all()
    pair = {(r.county_fips, r.peer_fips): r.distance for r in got.itertuples()}
    assert all(abs(v - pair[(b, a)]) == 0 for (a, b), v in pair.items() if (b, a) in pair)
    for i in range(0, len(keys), 37):
        expected = sorted((d[i, j], keys[j]) for j in range(len(keys)) if j != i)[:5]
        mine = got[got.county_fips == keys[i]].sort_values("peer_rank")
        assert mine["peer_fips"].tolist() == [e[1] for e in expected]


def test_approx_state_quantiles_and_counts_within_bounds(spark, sf001):
    got = jobs.approx_state_quantiles(spark, sf001).toPandas()
    fact = CountyHealthModels(spark, sf001).fact
    rows = fact.filter(F.col("has_acs_data") & (F.col("state_abbr") != "US") & F.col("prevalence_pct").isNotNull())
    values = rows.select("state_abbr", "measure_id", F.col("prevalence_pct").cast("double").alias("v")).toPandas()
    groups = {k: np.sort(g["v"].to_numpy()) for k, g in values.groupby(["state_abbr", "measure_id"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.state_abbr, r.measure_id)]
        n = len(vals)
        assert r.n_values == n
        e = max(1.0, 0.01 * n)
        for p, v in [(0.5, r.median_pct), (0.9, r.p90_pct)]:
            assert v in vals
            assert (vals < v).sum() <= p * n + e and (vals <= v).sum() >= p * n - e
    counts = jobs.approx_profile_counts(spark, sf001).toPandas()
    raw = CountyHealthModels(spark, sf001).raw_measures.filter(F.col("locationid").isNotNull())
    exact = raw.groupBy("stateabbr", "measureid").agg(F.count_distinct("locationid").alias("d"),
                                                     F.count(F.lit(1)).alias("n")).toPandas()
    merged = counts.merge(exact, on=["stateabbr", "measureid"])
    assert len(merged) == len(exact) == len(counts)
    assert (merged["rows"] == merged["n"]).all()
    assert ((merged["approx_counties"] - merged["d"]).abs() <= np.maximum(1, 0.02 * merged["d"])).all()


def _land_clean_copy(spark, data_dir, target):
    """A cleaned copy of the landed tables, so that every check passes: one
    delivery per record key, values in range, no 2021 rows, complete census
    rows with full-width codes."""
    from pyspark.sql import Window

    rec = landed.read_measure_records(spark, data_dir)
    v = F.trim("data_value").try_cast("double")
    key = Window.partitionBy("locationid", "measureid", "year", "datavaluetypeid").orderBy(F.col("updated_at").desc())
    clean = (rec.filter((F.length("locationid") == 5) & F.col("year").isin("2022", "2023") & v.between(0, 100))
             .withColumn("_rn", F.row_number().over(key)).filter(F.col("_rn") == 1).drop("_rn"))
    clean.write.parquet(os.path.join(target, "places_raw.parquet"))
    ok_code = (F.length("state") == 2) & (F.length("county") == 3)
    detail = landed.read_demographic_detail(spark, data_dir)
    numeric = [c for c in detail.columns if c.endswith("E")]
    good = ok_code
    for c in numeric:
        good = good & (F.trim(c).try_cast("double") >= 1)
    detail = detail.filter(good).dropDuplicates(["state", "county"])
    profile = landed.read_demographic_profile(spark, data_dir)
    profile = profile.filter(ok_code & (F.trim("DP03_0099PE").try_cast("double").between(0, 100))).dropDuplicates(["state", "county"])
    keep = detail.select("state", "county").join(profile.select("state", "county"), ["state", "county"])
    detail.join(keep, ["state", "county"], "left_semi").write.parquet(os.path.join(target, "acs_detail_raw.parquet"))
    profile.join(keep, ["state", "county"], "left_semi").write.parquet(os.path.join(target, "acs_profile_raw.parquet"))


def test_refresh_runs_every_stage_on_clean_input(spark, sf0001):
    target = tempfile.mkdtemp(prefix="clean-")
    _land_clean_copy(spark, sf0001, target)
    root = tempfile.mkdtemp(prefix="refresh-")
    status = jobs.refresh_county_health(spark, target, root).orderBy("position").collect()
    assert [r["status"] for r in status] == ["ok"] * 12, status
    wide = os.path.join(root, "extracts", "county_health_wide")
    assert any(p.endswith(".csv") for p in os.listdir(wide))
    # a rerun is a clean full refresh with the same result
    again = jobs.refresh_county_health(spark, target, root).orderBy("position").collect()
    assert [r["status"] for r in again] == ["ok"] * 12
    assert spark.table("marts.fct_county_health_metrics").count() == CountyHealthModels(spark, target).fact.count()


def test_id_width_counts_every_row(spark):
    odd = spark.range(1500).selectExpr("'01001' AS locationid")
    usual = spark.range(4000).selectExpr("'010010001' AS locationid")
    assert ingest.infer_id_width(odd.coalesce(1).union(usual.coalesce(1))) == 9
    assert ingest.infer_id_width(odd) == 5
