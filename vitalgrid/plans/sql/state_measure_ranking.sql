SELECT state_abbr, county_count, avg_prevalence_pct, median_prevalence_pct, min_prevalence_pct, max_prevalence_pct,
       within_state_range, rank() OVER (ORDER BY mean_exact DESC NULLS FIRST) AS state_burden_rank
FROM (
    SELECT state_abbr, count(DISTINCT county_fips) AS county_count,
           CASE WHEN count(prevalence_pct) > 0 THEN
               (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0
                     THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))
                     ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0
           END AS avg_prevalence_pct,
           CAST(round(CAST(quantile_cont(CAST(prevalence_pct AS DOUBLE), 0.5) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS median_prevalence_pct,
           CAST(min(prevalence_pct) AS DOUBLE) AS min_prevalence_pct,
           CAST(max(prevalence_pct) AS DOUBLE) AS max_prevalence_pct,
           CAST(max(prevalence_pct) - min(prevalence_pct) AS DOUBLE) AS within_state_range,
           sum(CAST(prevalence_pct * 100 AS BIGINT)) / count(prevalence_pct) AS mean_exact
    FROM fact_acs
    WHERE measure_id = 'DIABETES' AND state_abbr <> 'US'
    GROUP BY state_abbr
)
ORDER BY avg_prevalence_pct DESC NULLS FIRST
