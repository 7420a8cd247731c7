SELECT measure_id, measure_short, measure_category, count(DISTINCT county_fips) AS counties_with_data,
       CASE WHEN count(prevalence_pct) > 0 THEN
           (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0
                 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))
                 ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0
       END AS national_avg_pct,
       CAST(round(CAST(quantile_cont(CAST(prevalence_pct AS DOUBLE), 0.5) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS national_median_pct,
       CAST(round(CAST(quantile_cont(CAST(prevalence_pct AS DOUBLE), 0.1) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS p10_pct,
       CAST(round(CAST(quantile_cont(CAST(prevalence_pct AS DOUBLE), 0.9) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS p90_pct,
       CAST(max(prevalence_pct) - min(prevalence_pct) AS DOUBLE) AS national_range
FROM fact_acs
GROUP BY measure_id, measure_short, measure_category
ORDER BY national_avg_pct DESC NULLS FIRST
