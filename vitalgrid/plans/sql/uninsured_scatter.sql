SELECT county_fips, county_name, state_abbr, prevalence_pct AS diabetes_prevalence_pct, pct_uninsured,
       median_household_income, total_population, population_size_category, income_quartile, uninsured_quartile
FROM fact_acs
WHERE measure_id = 'DIABETES'
ORDER BY pct_uninsured DESC NULLS FIRST, county_fips
