, highest AS (
    SELECT county_fips, measure_id, max(prevalence_pct) AS pct
    FROM fact_acs
    WHERE prevalence_pct IS NOT NULL
      AND measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH', 'CHD', 'STROKE', 'COPD', 'CASTHMA', 'DEPRESSION')
    GROUP BY county_fips, measure_id
), summed AS (
    SELECT county_fips, count(*) AS n, CAST(sum(pct * 100) AS BIGINT) AS hundredths
    FROM highest
    GROUP BY county_fips
), burden AS (
    -- The mean, rounded half away from zero in whole hundredths.
    SELECT county_fips, sign(hundredths) * ((2 * abs(hundredths) + n) // (2 * n)) / 100.0 AS burden_index
    FROM summed
), leading_counties AS (
    SELECT *, rank() OVER (ORDER BY burden_index DESC) AS national_burden_rank
    FROM burden
    ORDER BY burden_index DESC, county_fips
    LIMIT 50
)
SELECT county_fips, max(county_name) AS county_name, max(state_abbr) AS state_abbr, burden_index,
       national_burden_rank, max(total_population) AS total_population,
       max(median_household_income) AS median_household_income, max(income_quartile) AS income_quartile,
       max(prevalence_pct) FILTER (WHERE measure_id = 'DIABETES') AS diabetes_pct,
       max(prevalence_pct) FILTER (WHERE measure_id = 'OBESITY') AS obesity_pct,
       max(prevalence_pct) FILTER (WHERE measure_id = 'BPHIGH') AS hypertension_pct
FROM leading_counties JOIN fact_acs USING (county_fips)
WHERE measure_id IN (SELECT measure_id FROM highest)
GROUP BY county_fips, burden_index, national_burden_rank
ORDER BY burden_index DESC, county_fips
