SELECT population_size_category,
       CAST(list_position(['Rural (<25k)', 'Small (25k–100k)', 'Mid-size (100k–500k)', 'Large (500k–1M)', 'Metro (1M+)'],
                          population_size_category) AS INTEGER) AS tier_order,
       measure_id, count(DISTINCT county_fips) AS county_count, CASE WHEN count(prevalence_pct) > 0 THEN (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct)) ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0 END AS avg_prevalence_pct
FROM fact_acs
WHERE population_size_category IS NOT NULL
GROUP BY population_size_category, measure_id
