SELECT model, test, "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
SELECT 'stg_measures' AS model, 'not_null' AS test, 'county_fips' AS "column", count(*) FILTER (WHERE county_fips IS NULL) AS failures FROM stg_measures
UNION ALL
SELECT 'stg_measures' AS model, 'not_null' AS test, 'state_abbr' AS "column", count(*) FILTER (WHERE state_abbr IS NULL) AS failures FROM stg_measures
UNION ALL
SELECT 'stg_measures' AS model, 'not_null' AS test, 'data_year' AS "column", count(*) FILTER (WHERE data_year IS NULL) AS failures FROM stg_measures
UNION ALL
SELECT 'stg_measures' AS model, 'not_null' AS test, 'measure_id' AS "column", count(*) FILTER (WHERE measure_id IS NULL) AS failures FROM stg_measures
UNION ALL
SELECT 'stg_measures' AS model, 'not_null' AS test, 'value_type_id' AS "column", count(*) FILTER (WHERE value_type_id IS NULL) AS failures FROM stg_measures
UNION ALL
SELECT 'stg_measures' AS model, 'not_null' AS test, 'prevalence_pct' AS "column", count(*) FILTER (WHERE (prevalence_pct IS NOT NULL) AND prevalence_pct IS NULL) AS failures FROM stg_measures
UNION ALL
SELECT 'stg_measures', 'accepted_values', 'measure_id', count(DISTINCT measure_id) FILTER (WHERE measure_id NOT IN ('ACCESS2', 'ARTHRITIS', 'BINGE', 'BPHIGH', 'BPMED', 'CANCER', 'CASTHMA', 'CHD', 'CHECKUP', 'CHOLSCREEN', 'COGNITION', 'COLON_SCREEN', 'COPD', 'CSMOKING', 'DENTAL', 'DEPRESSION', 'DIABETES', 'DISABILITY', 'EMOTIONSPT', 'FOODINSECU', 'FOODSTAMP', 'GHLTH', 'HEARING', 'HIGHCHOL', 'HOUSINSECU', 'INDEPLIVE', 'LACKTRPT', 'LONELINESS', 'LPA', 'MAMMOUSE', 'MHLTH', 'MOBILITY', 'OBESITY', 'PHLTH', 'SELFCARE', 'SHUTUTILITY', 'SLEEP', 'STROKE', 'TEETHLOST', 'VISION')) FROM stg_measures
UNION ALL
SELECT 'stg_measures', 'accepted_values', 'data_year', count(DISTINCT data_year) FILTER (WHERE data_year NOT IN (2022, 2023)) FROM stg_measures
UNION ALL
SELECT 'stg_measures', 'accepted_values', 'value_type_id', count(DISTINCT value_type_id) FILTER (WHERE value_type_id NOT IN ('CrdPrv')) FROM stg_measures
UNION ALL
SELECT 'stg_demographics' AS model, 'not_null' AS test, 'county_fips' AS "column", count(*) FILTER (WHERE county_fips IS NULL) AS failures FROM stg_demographics
UNION ALL
SELECT 'stg_demographics' AS model, 'not_null' AS test, 'total_population' AS "column", count(*) FILTER (WHERE total_population IS NULL) AS failures FROM stg_demographics
UNION ALL
SELECT 'stg_demographics' AS model, 'not_null' AS test, 'pct_uninsured' AS "column", count(*) FILTER (WHERE pct_uninsured IS NULL) AS failures FROM stg_demographics
UNION ALL
SELECT 'stg_demographics' AS model, 'not_null' AS test, 'pct_65_plus' AS "column", count(*) FILTER (WHERE pct_65_plus IS NULL) AS failures FROM stg_demographics
UNION ALL
SELECT 'stg_demographics' AS model, 'not_null' AS test, 'pct_below_poverty' AS "column", count(*) FILTER (WHERE pct_below_poverty IS NULL) AS failures FROM stg_demographics
UNION ALL
SELECT 'stg_demographics' AS model, 'not_null' AS test, 'acs_year' AS "column", count(*) FILTER (WHERE acs_year IS NULL) AS failures FROM stg_demographics
UNION ALL
SELECT 'stg_demographics', 'accepted_values', 'acs_year', count(DISTINCT acs_year) FILTER (WHERE acs_year NOT IN (2022)) FROM stg_demographics
UNION ALL
SELECT 'stg_demographics', 'unique', 'county_fips', (SELECT count(*) FROM (SELECT county_fips FROM stg_demographics WHERE county_fips IS NOT NULL GROUP BY county_fips HAVING count(*) > 1))
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'county_fips' AS "column", count(*) FILTER (WHERE county_fips IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'total_population' AS "column", count(*) FILTER (WHERE total_population IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'pct_uninsured' AS "column", count(*) FILTER (WHERE pct_uninsured IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'income_quartile' AS "column", count(*) FILTER (WHERE income_quartile IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'uninsured_quartile' AS "column", count(*) FILTER (WHERE uninsured_quartile IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'poverty_quartile' AS "column", count(*) FILTER (WHERE poverty_quartile IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics' AS model, 'not_null' AS test, 'population_size_category' AS "column", count(*) FILTER (WHERE population_size_category IS NULL) AS failures FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics', 'accepted_values', 'income_quartile', count(DISTINCT income_quartile) FILTER (WHERE income_quartile NOT IN (1, 2, 3, 4)) FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics', 'accepted_values', 'uninsured_quartile', count(DISTINCT uninsured_quartile) FILTER (WHERE uninsured_quartile NOT IN (1, 2, 3, 4)) FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics', 'accepted_values', 'poverty_quartile', count(DISTINCT poverty_quartile) FILTER (WHERE poverty_quartile NOT IN (1, 2, 3, 4)) FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics', 'accepted_values', 'population_size_category', count(DISTINCT population_size_category) FILTER (WHERE population_size_category NOT IN ('Rural (<25k)', 'Small (25k–100k)', 'Mid-size (100k–500k)', 'Large (500k–1M)', 'Metro (1M+)')) FROM dim_county_demographics
UNION ALL
SELECT 'dim_county_demographics', 'unique', 'county_fips', (SELECT count(*) FROM (SELECT county_fips FROM dim_county_demographics WHERE county_fips IS NOT NULL GROUP BY county_fips HAVING count(*) > 1))
UNION ALL
SELECT 'fct_county_health_metrics' AS model, 'not_null' AS test, 'county_fips' AS "column", count(*) FILTER (WHERE county_fips IS NULL) AS failures FROM fct_county_health_metrics
UNION ALL
SELECT 'fct_county_health_metrics' AS model, 'not_null' AS test, 'measure_id' AS "column", count(*) FILTER (WHERE measure_id IS NULL) AS failures FROM fct_county_health_metrics
UNION ALL
SELECT 'fct_county_health_metrics' AS model, 'not_null' AS test, 'national_pct_rank' AS "column", count(*) FILTER (WHERE national_pct_rank IS NULL) AS failures FROM fct_county_health_metrics
UNION ALL
SELECT 'fct_county_health_metrics' AS model, 'not_null' AS test, 'state_pct_rank' AS "column", count(*) FILTER (WHERE state_pct_rank IS NULL) AS failures FROM fct_county_health_metrics
UNION ALL
SELECT 'fct_county_health_metrics' AS model, 'not_null' AS test, 'has_acs_data' AS "column", count(*) FILTER (WHERE has_acs_data IS NULL) AS failures FROM fct_county_health_metrics
)
