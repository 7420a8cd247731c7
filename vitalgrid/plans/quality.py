"""Quality checks, model tests, profiles and data reports of the inputs.

All results are DataFrames. The suites (``validate_raw_inputs``,
``run_model_tests``) report every result; ``operators.checks.enforce`` fails
a run afterwards when a hard result did not pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.functions import is_national_id, rounded_mean
from vitalgrid.operators.checks import (
    HARD,
    RESULT_SCHEMA,
    WARN,
    count_result,
    extra_rows,
    literal_result,
    union_all,
)
from vitalgrid.operators.dedup import latest_per_key
from vitalgrid.operators.materialize import write_observed

MEASURE_REQUIRED = ["year", "stateabbr", "locationid", "measureid", "data_value", "datavaluetypeid", "category"]
DEMOGRAPHIC_REQUIRED = [
    "fips", "NAME", "total_population", "median_household_income", "pct_uninsured", "pct_65_plus",
    "pct_below_poverty",
]
DEMOGRAPHIC_PCT_COLUMNS = [
    "pct_uninsured", "pct_65_plus", "pct_below_poverty", "pct_white", "pct_black", "pct_asian", "pct_hispanic",
]
DUPLICATE_KEY = ["locationid", "measureid", "year"]


def _digits(width: int) -> str:
    return rf"^[0-9]{{{width}}}\z"  # $ would also match before a closing line break


def validate_raw_inputs(
    spark: SparkSession,
    measures: DataFrame | None,
    demographics: DataFrame | None,
    id_width: int = domain.DEFAULT_ID_WIDTH,
    max_null_pct: float = 5.0,
    min_coverage_pct: float = 98.0,
) -> DataFrame:
    """The raw-input suite over the raw measures (required) and demographics
    (optional; its checks are skipped when absent).

    Row-level checks are counted while the keys of either table are stored, so each
    table is read once; duplicates and coverage read the stored keys."""
    results = [literal_result(spark, "exists", "P", HARD, "0" if measures is not None else "1", measures is not None)]
    if measures is None:
        return union_all(results)
    results.append(literal_result(
        spark, "exists", "A", WARN, "0" if demographics is not None else "1", demographics is not None
    ))
    for c in MEASURE_REQUIRED:
        present = c in measures.columns
        results.append(literal_result(spark, "has_column", c, HARD, "0" if present else "1", present))
    if demographics is not None:
        for c in DEMOGRAPHIC_REQUIRED:
            present = c in demographics.columns
            results.append(literal_result(spark, "has_column", c, HARD, "0" if present else "1", present))

    loc = F.col("locationid")
    prefix = F.substring(loc, 1, 2)
    state = F.when(prefix.rlike(r"^[0-9]{2}\z"), prefix.cast("int"))
    is_state = F.coalesce(state.between(1, domain.LAST_STATE) & ~state.isin(domain.UNASSIGNED_STATES), F.lit(False))
    keys, seen = write_observed(measures, DUPLICATE_KEY, {
        "rows": F.count(F.lit(1)),
        "key_length": F.count_if(F.length(loc) != id_width),
        "key_digits": F.count_if(~loc.rlike(_digits(id_width))),
        "in_range": F.count_if(~F.col("data_value").between(0, 100)),
        "nulls": F.count_if(F.col("data_value").isNull()),
        "prefixes": F.collect_set(F.when(loc.isNotNull() & ~is_state, prefix)),
    })
    prefixes = ",".join(sorted(seen["prefixes"]))
    rows = [
        *[(check, column, HARD, str(seen[check]), seen[check] == 0)
          for check, column in [("key_length", "locationid"), ("key_digits", "locationid"), ("in_range", "data_value")]],
        ("state_prefix", "locationid", WARN, prefixes, not prefixes),
        ("null_rate", "data_value", WARN, str(seen["nulls"]),
         not seen["rows"] or seen["nulls"] * 100 < seen["rows"] * max_null_pct),
    ]
    results.append(count_result(extra_rows(keys, DUPLICATE_KEY), "no_duplicates", ",".join(DUPLICATE_KEY), HARD))

    if demographics is not None:
        fips = F.col("fips")
        demographic_keys, found = write_observed(demographics, ["fips"], {
            "key_length": F.count_if(F.length(fips) != id_width),
            "key_digits": F.count_if(~fips.rlike(_digits(id_width))),
            "positive": F.count_if(F.col("median_household_income") <= 0),
            **{c: F.count_if(~F.col(c).between(0, 100)) for c in DEMOGRAPHIC_PCT_COLUMNS},
        })
        rows += [(check, column, HARD, str(found[check]), found[check] == 0) for check, column in
                 [("key_length", "fips"), ("key_digits", "fips"), ("positive", "median_household_income")]]
        rows += [("in_range", c, WARN, str(found[c]), found[c] == 0) for c in DEMOGRAPHIC_PCT_COLUMNS]
        wanted = keys.select(loc.alias("k")).filter(F.col("k").isNotNull()).distinct()
        held = demographic_keys.select(fips.alias("k")).filter(F.col("k").isNotNull()).distinct()
        matched = wanted.join(held.withColumn("_hit", F.lit(1)), "k", "left")
        cov = matched.agg(F.count(F.lit(1)).alias("_n"), F.count("_hit").alias("_m"))
        results.append(cov.select(
            F.lit("coverage").alias("check"), F.lit("locationid").alias("column"), F.lit(WARN).alias("severity"),
            (F.col("_n") - F.col("_m")).cast("string").alias("observed"),
            F.coalesce(F.col("_m") * 100 >= F.col("_n") * F.lit(min_coverage_pct), F.lit(False)).alias("passed"),
        ))
    return union_all([*results, spark.createDataFrame(rows, RESULT_SCHEMA)])


def run_model_tests(staged_measures: DataFrame, staged_demographics: DataFrame, dimension: DataFrame,
                    fact: DataFrame) -> DataFrame:
    """Declared column tests of the staged models and marts: failing counts.
    Each model's not-NULL and accepted-value tests share one aggregate pass."""
    def tests(model: str, df: DataFrame, not_null, accepted, unique) -> DataFrame:
        aggs, meta = [], []
        for col, where in not_null:
            cond = F.col(col).isNull() if where is None else (where & F.col(col).isNull())
            aggs.append(F.count_if(cond))
            meta.append(("not_null", col))
        for col, values in accepted:
            aggs.append(F.count_distinct(F.when(~F.col(col).isin(values), F.col(col))))
            meta.append(("accepted_values", col))
        counted = df.agg(*[a.alias(f"t{i}") for i, a in enumerate(aggs)])
        rows = F.array(*[
            F.struct(
                F.lit(model).alias("model"), F.lit(t).alias("test"), F.lit(c).alias("column"),
                F.col(f"t{i}").cast("long").alias("failures"),
            )
            for i, (t, c) in enumerate(meta)
        ])
        out = [counted.select(F.inline(rows))]
        for col in unique:
            dup = df.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
            out.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit("unique").alias("test"), F.lit(col).alias("column"),
                F.col("failures").cast("long"),
            ))
        return union_all(out)

    s = tests(
        "stg_measures", staged_measures,
        [("county_fips", None), ("state_abbr", None), ("data_year", None), ("measure_id", None),
         ("value_type_id", None), ("prevalence_pct", F.col("prevalence_pct").isNotNull())],
        [("measure_id", domain.MEASURE_CODES), ("data_year", domain.ACCEPTED_YEARS), ("value_type_id", [domain.CRUDE])],
        [],
    )
    d = tests(
        "stg_demographics", staged_demographics,
        [(c, None) for c in ["county_fips", "total_population", "pct_uninsured", "pct_65_plus", "pct_below_poverty",
                             "acs_year"]],
        [("acs_year", [domain.ACS_YEAR])],
        ["county_fips"],
    )
    k = tests(
        "dim_county_demographics", dimension,
        [(c, None) for c in ["county_fips", "total_population", "pct_uninsured", "income_quartile",
                             "uninsured_quartile", "poverty_quartile", "population_size_category"]],
        [("income_quartile", [1, 2, 3, 4]), ("uninsured_quartile", [1, 2, 3, 4]), ("poverty_quartile", [1, 2, 3, 4]),
         ("population_size_category", domain.SIZE_TIER_LABELS)],
        ["county_fips"],
    )
    f = tests(
        "fct_county_health_metrics", fact,
        [(c, None) for c in ["county_fips", "measure_id", "national_pct_rank", "state_pct_rank", "has_acs_data"]],
        [], [],
    )
    out = union_all([s, d, k, f])
    return out.withColumn("passed", F.col("failures") == 0)


def null_rate_report(measures: DataFrame, demographics: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Per column of both raw tables: NULL count and share against a threshold."""
    def per_table(name: str, df: DataFrame) -> DataFrame:
        counted = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                                          for i, c in enumerate(df.columns)])
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
            for i, c in enumerate(df.columns)
        ])
        return counted.select(F.lit(name).alias("table_name"), F.col("_n").alias("total_rows"), F.inline(rows))

    out = per_table("measures", measures).unionByName(per_table("demographics", demographics))
    pct = F.when(F.col("total_rows") > 0, F.col("null_rows") * 100.0 / F.col("total_rows"))
    return out.select(
        "table_name", "column_name", F.col("total_rows").cast("long"), F.col("null_rows").cast("long"),
        pct.alias("null_pct"), (pct < F.lit(threshold_pct)).alias("below_threshold"),
    )


def _measure_row_key():
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return F.concat(part("locationid"), F.lit("|"), part("measureid"), F.lit("|"), part("year"))


def invalid_value_report(measures: DataFrame, demographics: DataFrame,
                         id_width: int = domain.DEFAULT_ID_WIDTH) -> DataFrame:
    """Every raw row breaking a value rule, once per broken rule; one pass per table."""
    def broken(df, table, key, rules):
        found = F.array(*[
            F.when(cond, F.struct(
                F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")
            ))
            for rule, column, cond in rules
        ])
        rows = df.select(key.alias("row_key"), F.explode(F.filter(found, lambda rule: rule.isNotNull())).alias("_r"))
        return rows.select(F.lit(table).alias("table_name"), "_r.rule", "_r.column_name", "row_key", "_r.value")

    digits = _digits(id_width)
    measure_rules = [
        ("key_format", "locationid", ~F.col("locationid").rlike(digits)),
        ("value_range", "data_value", ~F.col("data_value").between(0, 100)),
    ]
    demographic_rules = [
        ("key_format", "fips", ~F.col("fips").rlike(digits)),
        ("positive", "median_household_income", F.col("median_household_income") <= 0),
        *[("pct_range", c, ~F.col(c).between(0, 100)) for c in DEMOGRAPHIC_PCT_COLUMNS],
    ]
    return broken(measures, "measures", _measure_row_key(), measure_rules).unionByName(
        broken(demographics, "demographics", F.coalesce("fips", F.lit("")), demographic_rules)
    )


def duplicate_record_report(measures: DataFrame) -> DataFrame:
    """Record keys occurring more than once, with how often, whether their
    values disagree and the latest publication time."""
    per = measures.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("data_value").alias("distinct_values"),
        F.max("updated_at").alias("latest_update"),
    ).filter(F.col("row_count") > 1)
    return per.select(
        *DUPLICATE_KEY, "row_count", (F.col("row_count") - 1).alias("extra_rows"), "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"), "latest_update",
    ).orderBy(*DUPLICATE_KEY)


def unmatched_county_keys(measures: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct county keys of both tables, labelled by the side(s) holding them."""
    p = measures.select(F.col("locationid").alias("county_key")).filter(F.col("county_key").isNotNull()).distinct()
    a = demographics.select(F.col("fips").alias("county_key")).filter(F.col("county_key").isNotNull()).distinct()
    both = p.withColumn("_p", F.lit(True)).join(a.withColumn("_a", F.lit(True)), "county_key", "full_outer")
    side = (F.when(F.col("_p") & F.col("_a"), "both").when(F.col("_p"), "measures_only")
            .otherwise("demographics_only"))
    return both.select("county_key", side.alias("side")).orderBy("county_key")


def profile_measure_records(measures: DataFrame) -> DataFrame:
    """One-row profile of the raw measures."""
    return measures.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("locationid").alias("unique_counties"),
        F.count_distinct("measureid").alias("unique_measures"),
        F.array_join(F.sort_array(F.collect_set("measureid")), ",").alias("measure_ids"),
        F.array_join(F.transform(F.sort_array(F.collect_set("year")), lambda y: y.cast("string")), ",").alias("years"),
        F.count_if(F.col("data_value").isNull()).alias("null_data_value"),
    )


def profile_demographics(demographics: DataFrame) -> DataFrame:
    """One-row profile of the raw demographics."""
    return demographics.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("fips").alias("unique_fips"),
        F.count_if(F.col("median_household_income").isNull()).alias("null_median_income"),
        F.count_if(F.col("pct_uninsured").isNull()).alias("null_pct_uninsured"),
        F.percentile("median_household_income", 0.5).alias("median_income"),
        F.avg("pct_uninsured").alias("mean_pct_uninsured"),
    )


def measure_catalog(measures: DataFrame) -> DataFrame:
    """One row per measure code: its most frequent texts (ties to the smallest),
    how many variants any text has, rows, data years and list membership."""
    texts = [("measure", "measure_name"), ("short_question_text", "measure_short"),
             ("category", "measure_category"), ("categoryid", "category_id")]
    per = measures.filter(F.col("measureid").isNotNull()).groupBy("measureid").agg(
        *[F.mode(src, True).alias(out) for src, out in texts],
        *[F.count_distinct(src).alias(f"_v{i}") for i, (src, _) in enumerate(texts)],
        F.count(F.lit(1)).alias("rows"),
        F.array_join(F.transform(F.sort_array(F.collect_set("year")), lambda y: y.cast("string")), ",").alias("years"),
    )
    return per.select(
        F.col("measureid").alias("measure_id"), *[out for _, out in texts],
        F.greatest(*[F.col(f"_v{i}") for i in range(len(texts))]).alias("variants"),
        "rows", "years", F.col("measureid").isin(domain.MEASURE_CODES).alias("in_accepted_list"),
    )


def measure_coverage_gaps(staged_measures: DataFrame) -> DataFrame:
    """Per county: measures with a row, measures with a value, and the codes
    of the 40-code list without a value (sorted, comma-joined).

    A county has few measures, so they are counted as sets in the tasks that already hold
    its rows. Counting distinct ones would shuffle every row twice over."""
    all_codes = F.array(*[F.lit(m) for m in sorted(domain.MEASURE_CODES)])
    valued = F.when(F.col("prevalence_pct").isNotNull(), F.col("measure_id"))
    per = staged_measures.groupBy("county_fips").agg(
        F.max("state_abbr").alias("state_abbr"),
        F.collect_set("measure_id").alias("_listed"),
        F.collect_set(valued).alias("_have"),
    )
    return per.select(
        "county_fips", "state_abbr",
        F.size("_listed").cast("long").alias("measures_with_row"),
        F.size("_have").cast("long").alias("measures_with_value"),
        F.array_join(F.sort_array(F.array_except(all_codes, F.col("_have"))), ",").alias("missing_measures"),
    )


def layer_row_counts(layers: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (layer name, DataFrame) with its exact row count."""
    return union_all([
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        for name, df in layers
    ])


def year_over_year_change(measures: DataFrame, y0: int = 2022, y1: int = 2023) -> DataFrame:
    """Change in value between two data years per county and measure having
    a non-NULL value in both (one record per year: the latest published)."""
    rows = measures.filter(F.col("locationid").isNotNull() & ~is_national_id(F.col("locationid")))
    rows = rows.filter(F.col("year").isin(y0, y1))
    latest = latest_per_key(
        rows, ["locationid", "measureid", "year"],
        [F.col("updated_at").desc_nulls_last(), F.col("data_value").desc_nulls_last()],
    )
    per = latest.groupBy("locationid", "measureid").agg(
        F.max(F.when(F.col("year") == y0, F.col("data_value"))).alias("_v0"),
        F.max(F.when(F.col("year") == y1, F.col("data_value"))).alias("_v1"),
        F.max(F.when(F.col("year") == y1, F.col("stateabbr"))).alias("state_abbr"),
    ).filter(F.col("_v0").isNotNull() & F.col("_v1").isNotNull())
    v0 = F.col("_v0").try_cast("decimal(6,2)")
    v1 = F.col("_v1").try_cast("decimal(6,2)")
    out = per.select(
        F.col("locationid").alias("county_fips"), F.col("measureid").alias("measure_id"), "state_abbr",
        v0.alias("value_y0"), v1.alias("value_y1"),
    ).filter(F.col("value_y0").isNotNull() & F.col("value_y1").isNotNull())
    change = (F.col("value_y1") - F.col("value_y0")).cast("decimal(7,2)")
    pct = F.when(F.col("value_y0") != 0, F.round(F.try_divide(change * 100, F.col("value_y0")), 2).cast("double"))
    return out.withColumn("change", change).withColumn("pct_change", pct)


def approx_measure_summary(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per measure: exact count and mean, approximate 10th, 50th and 90th
    percentiles (quantile sketches with rank error ~1/accuracy, merged
    map-side), for inputs too large for exact percentiles."""
    rows = fact.filter(F.col("has_acs_data"))
    v = F.col("prevalence_pct").cast("double")
    stats = rows.groupBy("measure_id").agg(
        rounded_mean("prevalence_pct").alias("national_avg_pct"),
        F.percentile_approx(v, [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    # Counted apart: beside a distinct count, every county would get a sketch of its own.
    counties = rows.groupBy(F.col("measure_id").alias("_measure")).agg(
        F.count_distinct("county_fips").alias("counties_with_data")
    )
    return stats.join(counties, F.col("measure_id").eqNullSafe(F.col("_measure"))).select(
        "measure_id", "counties_with_data", "national_avg_pct",
        F.col("_q")[0].alias("p10_pct"), F.col("_q")[1].alias("median_pct"), F.col("_q")[2].alias("p90_pct"),
    )


def approx_state_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per state and measure."""
    rows = fact.filter(F.col("has_acs_data") & (F.col("state_abbr") != domain.NATIONAL_STATE))
    rows = rows.filter(F.col("prevalence_pct").isNotNull())
    v = F.col("prevalence_pct").cast("double")
    stats = rows.groupBy("state_abbr", "measure_id").agg(
        F.count(v).alias("n_values"), F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select("state_abbr", "measure_id", "n_values", F.col("_q")[0].alias("median_pct"),
                        F.col("_q")[1].alias("p90_pct"))


def approx_profile_counts(measures: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and approximate distinct counties (HyperLogLog++) per state and
    measure of the raw records."""
    rows = measures.filter(F.col("locationid").isNotNull())
    return rows.groupBy("stateabbr", "measureid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("locationid", rsd).alias("approx_counties"),
    )


def state_year_trend(measures: DataFrame) -> DataFrame:
    """Per state, measure and data year: counties reporting and their mean
    value, from the latest published record of each county, measure and year
    (national rows and missing ids left out). Lines the two release years
    up for trend views."""
    rows = measures.filter(F.col("locationid").isNotNull() & ~is_national_id(F.col("locationid")))
    latest = latest_per_key(
        rows, ["locationid", "measureid", "year"],
        [F.col("updated_at").desc_nulls_last(), F.col("data_value").desc_nulls_last()],
    )
    value = F.col("data_value").try_cast("decimal(6,2)")
    per = latest.withColumn("_v", value).groupBy("stateabbr", "measureid", "year").agg(
        F.count_distinct("locationid").alias("county_count"),
        F.count("_v").alias("counties_with_value"),
        rounded_mean("_v").alias("avg_value"),
    )
    return per.select(
        F.col("stateabbr").alias("state_abbr"), F.col("measureid").alias("measure_id"),
        F.col("year").alias("data_year"), "county_count", "counties_with_value", "avg_value",
    )
