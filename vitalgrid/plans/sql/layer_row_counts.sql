SELECT 'landed' AS layer, count(*) AS row_count FROM places_raw
UNION ALL SELECT 'raw_measures', count(*) FROM raw_measures
UNION ALL SELECT 'staged_measures', count(*) FROM stg_measures
UNION ALL SELECT 'enriched', count(*) FROM enriched
UNION ALL SELECT 'fact', count(*) FROM fct_county_health_metrics
UNION ALL SELECT 'fact_with_demographics', count(*) FROM fact_acs
UNION ALL SELECT 'landed_demographics', count(*) FROM acs_detail_raw
UNION ALL SELECT 'raw_demographics', count(*) FROM raw_demographics
UNION ALL SELECT 'dimension', count(*) FROM dim_county_demographics
UNION ALL SELECT 'wide_extract', count(DISTINCT county_fips) FROM fact_acs
