SELECT income_quartile, measure_id, measure_short, count(DISTINCT county_fips) AS county_count,
       CASE WHEN count(prevalence_pct) > 0 THEN (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct)) ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0 END AS avg_prevalence_pct,
       CAST(round(CAST(stddev_samp(CAST(prevalence_pct AS DOUBLE)) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS stddev_prevalence
FROM fact_acs
WHERE income_quartile IS NOT NULL
  AND measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH', 'CHD', 'STROKE', 'COPD', 'DEPRESSION', 'CASTHMA')
GROUP BY income_quartile, measure_id, measure_short
ORDER BY measure_id, income_quartile
