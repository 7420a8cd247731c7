SELECT c.county_fips, c.county_name, c.state_abbr, r.data_value AS dental_visit_pct, c.prevalence_pct AS diabetes_pct,
       c.median_household_income, c.pct_uninsured, c.income_quartile, c.total_population,
       CASE WHEN r.data_value < 50 THEN 'Very low dental access (<50%)'
            WHEN r.data_value < 60 THEN 'Low dental access (50–60%)'
            WHEN r.data_value < 70 THEN 'Moderate dental access (60–70%)'
            ELSE 'Higher dental access (70%+)' END AS dental_access_tier
FROM raw_measures r JOIN fact_acs c ON r.locationid = c.county_fips
WHERE r.measureid = 'DENTAL' AND r.datavaluetypeid = 'CrdPrv' AND NOT regexp_matches(r.locationid, '^0*59$')
  AND r.data_value IS NOT NULL AND c.measure_id = 'DIABETES'
ORDER BY dental_visit_pct
