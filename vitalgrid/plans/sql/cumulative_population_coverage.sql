SELECT county_fips, county_name, state_abbr, prevalence_pct, total_population,
       CAST(cumulative_population AS BIGINT) AS cumulative_population,
       CASE WHEN total > 0 THEN ((2 * 10000 * cumulative_population + total) // (2 * total)) / 100.0 END AS cumulative_pop_pct_of_us
FROM (
    SELECT *, sum(total_population) OVER (ORDER BY prevalence_pct DESC NULLS FIRST, county_fips
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_population,
           sum(total_population) OVER () AS total
    FROM fact_acs WHERE measure_id = 'DIABETES'
)
ORDER BY prevalence_pct DESC NULLS FIRST, county_fips
LIMIT 100
