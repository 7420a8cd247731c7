SELECT county_fips, county_name, state_abbr, prevalence_pct, national_pct_rank, ci_low, ci_high, total_population,
       median_household_income, income_quartile
FROM fact_acs
WHERE measure_id = 'DIABETES'
ORDER BY prevalence_pct DESC NULLS FIRST, county_fips
LIMIT 25
