SELECT segment, quartile, measure_id, count(DISTINCT county_fips) AS county_count,
       CASE WHEN count(prevalence_pct) > 0 THEN (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct)) ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0 END AS avg_prevalence_pct,
       CAST(round(CAST(stddev_samp(CAST(prevalence_pct AS DOUBLE)) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS stddev_prevalence
FROM (
    SELECT 'income_quartile' AS segment, income_quartile AS quartile, county_fips, measure_id, prevalence_pct FROM fact_acs
    UNION ALL SELECT 'uninsured_quartile', uninsured_quartile, county_fips, measure_id, prevalence_pct FROM fact_acs
    UNION ALL SELECT 'poverty_quartile', poverty_quartile, county_fips, measure_id, prevalence_pct FROM fact_acs
    UNION ALL SELECT 'population_quartile', population_quartile, county_fips, measure_id, prevalence_pct FROM fact_acs
)
WHERE quartile IS NOT NULL
GROUP BY segment, quartile, measure_id
