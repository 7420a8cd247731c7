SELECT f.county_fips, f.county_name, f.state_abbr, f.prevalence_pct, f.national_pct_rank, f.median_household_income,
       f.pct_uninsured, f.pct_below_poverty, f.income_quartile, f.uninsured_quartile, f.total_population,
       k.population_size_category
FROM fact_acs f JOIN dim_county_demographics k ON f.county_fips = k.county_fips
WHERE f.measure_id = 'DIABETES' AND f.income_quartile = 1 AND f.national_pct_rank >= 75
ORDER BY f.prevalence_pct DESC NULLS FIRST
