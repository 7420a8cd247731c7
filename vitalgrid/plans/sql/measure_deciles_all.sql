SELECT measure_id, decile, count(*) AS county_count, CAST(min(prevalence_pct) AS DOUBLE) AS min_pct,
       CAST(max(prevalence_pct) AS DOUBLE) AS max_pct, CASE WHEN count(prevalence_pct) > 0 THEN (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct)) ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0 END AS avg_pct
FROM (
    SELECT measure_id, prevalence_pct,
           CAST(ntile(10) OVER (PARTITION BY measure_id ORDER BY prevalence_pct ASC NULLS LAST, county_fips) AS INTEGER) AS decile
    FROM fact_acs
)
GROUP BY measure_id, decile
