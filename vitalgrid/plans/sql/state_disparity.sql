SELECT state_abbr, measure_id, measure_short, count(DISTINCT county_fips) AS county_count,
       CAST(min(prevalence_pct) AS DOUBLE) AS best_county_pct, CAST(max(prevalence_pct) AS DOUBLE) AS worst_county_pct,
       CAST(max(prevalence_pct) - min(prevalence_pct) AS DOUBLE) AS disparity_gap,
       CASE WHEN count(prevalence_pct) > 0 THEN
           (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0
                 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))
                 ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0
       END AS state_avg_pct,
       CAST(round(CAST(stddev_samp(CAST(prevalence_pct AS DOUBLE)) AS DECIMAL(18, 12)), 2) AS DOUBLE) AS stddev_pct,
       max(county_name) FILTER (WHERE prevalence_pct = max_v) AS worst_county_name
FROM (
    SELECT *, max(prevalence_pct) OVER (PARTITION BY state_abbr, measure_id, measure_short) AS max_v
    FROM fact_acs WHERE measure_id = 'DIABETES' AND state_abbr <> 'US'
)
GROUP BY state_abbr, measure_id, measure_short
HAVING count(DISTINCT county_fips) >= 5
ORDER BY disparity_gap DESC NULLS FIRST, state_abbr
