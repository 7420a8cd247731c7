SELECT county_fips, county_name, state_abbr, prevalence_pct AS diabetes_prevalence_pct, pct_uninsured,
       pct_below_poverty, median_household_income, total_population, population_size_category, national_pct_rank
FROM fact_acs
WHERE measure_id = 'DIABETES' AND uninsured_quartile = 4 AND income_quartile = 1
ORDER BY prevalence_pct DESC NULLS FIRST, county_fips
