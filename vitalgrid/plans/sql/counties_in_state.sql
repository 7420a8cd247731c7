SELECT county_fips, county_name, prevalence_pct, state_pct_rank, national_pct_rank, median_household_income,
       pct_uninsured, income_quartile
FROM fct_county_health_metrics
WHERE measure_id = 'DIABETES' AND state_abbr = 'MS'
ORDER BY prevalence_pct DESC NULLS FIRST, county_fips
