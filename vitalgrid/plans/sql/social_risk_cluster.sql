SELECT county_fips, county_name, state_abbr, total_population, income_quartile, median_household_income,
       food_insecurity_pct, housing_insecurity_pct, lack_transport_pct, loneliness_pct, diabetes_pct, depression_pct,
       CAST(round(CAST(coalesce(food_insecurity_pct, 0) + coalesce(housing_insecurity_pct, 0) + coalesce(lack_transport_pct, 0) AS DECIMAL(12, 2))
                  / CAST(3 AS DECIMAL(12, 0)), 2) AS DOUBLE) AS avg_sdoh_burden
FROM (
    SELECT county_fips, county_name, state_abbr, total_population, income_quartile, median_household_income,
           max(prevalence_pct) FILTER (WHERE measure_id = 'FOODINSECU') AS food_insecurity_pct,
           max(prevalence_pct) FILTER (WHERE measure_id = 'HOUSINSECU') AS housing_insecurity_pct,
           max(prevalence_pct) FILTER (WHERE measure_id = 'LACKTRPT') AS lack_transport_pct,
           max(prevalence_pct) FILTER (WHERE measure_id = 'LONELINESS') AS loneliness_pct,
           max(prevalence_pct) FILTER (WHERE measure_id = 'DIABETES') AS diabetes_pct,
           max(prevalence_pct) FILTER (WHERE measure_id = 'DEPRESSION') AS depression_pct
    FROM fact_acs
    WHERE measure_id IN ('FOODINSECU', 'HOUSINSECU', 'LACKTRPT', 'LONELINESS', 'DIABETES', 'DEPRESSION')
    GROUP BY county_fips, county_name, state_abbr, total_population, income_quartile, median_household_income
)
WHERE food_insecurity_pct IS NOT NULL AND housing_insecurity_pct IS NOT NULL
ORDER BY avg_sdoh_burden DESC, county_fips
LIMIT 50
