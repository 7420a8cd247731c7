, grouped AS (
    SELECT f.*, CASE WHEN k.pct_hispanic >= 50 THEN 'Majority Hispanic'
                     WHEN k.pct_black >= 30 THEN 'High Black share (≥30%)'
                     WHEN k.pct_white >= 75 THEN 'Majority White (≥75%)'
                     ELSE 'Mixed / Other' END AS racial_composition_group
    FROM fact_acs f JOIN dim_county_demographics k ON f.county_fips = k.county_fips
    WHERE f.measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH', 'ACCESS2')
)
SELECT racial_composition_group, count(DISTINCT county_fips) AS county_count,
       CASE WHEN count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END)))) END) / 100.0 END AS avg_diabetes_pct,
       CASE WHEN count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END)))) END) / 100.0 END AS avg_obesity_pct,
       CASE WHEN count((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'BPHIGH' THEN prevalence_pct END)))) END) / 100.0 END AS avg_hypertension_pct,
       CASE WHEN count((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'ACCESS2' THEN prevalence_pct END)))) END) / 100.0 END AS avg_no_insurance_pct,
       CASE WHEN count(median_household_income) > 0 THEN
           CAST((2 * sum(CAST(median_household_income AS BIGINT)) + count(median_household_income)) // (2 * count(median_household_income)) AS DOUBLE) END AS avg_median_income,
       CASE WHEN count(pct_uninsured) > 0 THEN (CASE WHEN sum(CAST(pct_uninsured * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(pct_uninsured * 100 AS BIGINT)) + count(pct_uninsured)) // (2 * count(pct_uninsured)) ELSE -((-2 * sum(CAST(pct_uninsured * 100 AS BIGINT)) + count(pct_uninsured)) // (2 * count(pct_uninsured))) END) / 100.0 END AS avg_pct_uninsured
FROM grouped
GROUP BY racial_composition_group
ORDER BY avg_diabetes_pct DESC NULLS FIRST
