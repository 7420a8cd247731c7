SELECT measure_id, CAST(position AS INTEGER) AS position, county_fips, county_name, state_abbr, prevalence_pct,
       national_pct_rank, ci_low, ci_high, total_population, median_household_income, income_quartile
FROM (
    SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY prevalence_pct DESC NULLS FIRST, county_fips) AS position
    FROM fact_acs
)
WHERE position <= 25
