SELECT county_fips, county_name, state_abbr, prevalence_pct, national_pct_rank, median_household_income,
       income_quartile, pct_uninsured, pct_65_plus, population_size_category
FROM fact_acs
WHERE measure_id = 'DIABETES' AND income_quartile = 4 AND national_pct_rank >= 75
ORDER BY prevalence_pct DESC NULLS FIRST, county_fips
