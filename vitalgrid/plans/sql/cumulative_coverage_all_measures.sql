SELECT measure_id, position, county_fips, prevalence_pct, total_population,
       CAST(cumulative_population AS BIGINT) AS cumulative_population,
       CASE WHEN total > 0 AND cumulative_population IS NOT NULL
            THEN ((2 * 10000 * cumulative_population + total) // (2 * total)) / 100.0 END AS cumulative_pop_pct
FROM (
    SELECT *, row_number() OVER w AS position,
           sum(total_population) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_population,
           sum(total_population) OVER (PARTITION BY measure_id) AS total
    FROM fact_acs
    WINDOW w AS (PARTITION BY measure_id ORDER BY prevalence_pct DESC NULLS FIRST, county_fips)
)
