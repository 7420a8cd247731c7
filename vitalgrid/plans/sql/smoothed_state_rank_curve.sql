SELECT state_abbr, county_name, county_rank_in_state, prevalence_pct,
       CAST(round(avg_dec, 2) AS DOUBLE) AS moving_avg_3_county
FROM (
    SELECT state_abbr, county_name, prevalence_pct,
           row_number() OVER w AS county_rank_in_state,
           CAST(sum(prevalence_pct) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS DECIMAL(18, 2))
               / CAST(nullif(count(prevalence_pct) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING), 0) AS DECIMAL(18, 0)) AS avg_dec
    FROM fact_acs
    WHERE measure_id = 'DIABETES' AND state_abbr = 'TX'
    WINDOW w AS (ORDER BY prevalence_pct DESC NULLS FIRST, county_fips)
)
ORDER BY county_rank_in_state
