SELECT state_abbr, measure_id, CAST(position AS INTEGER) AS position, county_fips, county_name, prevalence_pct,
       state_pct_rank, national_pct_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY state_abbr, measure_id ORDER BY prevalence_pct DESC NULLS FIRST, county_fips) AS position
    FROM fact_acs WHERE state_abbr <> 'US'
)
WHERE position <= 5
