SELECT population_size_category, count(DISTINCT county_fips) AS county_count,
       CASE WHEN count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'DIABETES' THEN prevalence_pct END)))) END) / 100.0 END AS avg_diabetes_pct,
       CASE WHEN count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'OBESITY' THEN prevalence_pct END)))) END) / 100.0 END AS avg_obesity_pct,
       CASE WHEN count((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'CSMOKING' THEN prevalence_pct END)))) END) / 100.0 END AS avg_smoking_pct,
       CASE WHEN count((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'LPA' THEN prevalence_pct END)))) END) / 100.0 END AS avg_no_exercise_pct,
       CASE WHEN count((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'DEPRESSION' THEN prevalence_pct END)))) END) / 100.0 END AS avg_depression_pct,
       CASE WHEN count((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END)) > 0 THEN (CASE WHEN sum(CAST((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END) * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END))) ELSE -((-2 * sum(CAST((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END) * 100 AS BIGINT)) + count((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END))) // (2 * count((CASE WHEN measure_id = 'CHECKUP' THEN prevalence_pct END)))) END) / 100.0 END AS avg_annual_checkup_pct,
       CASE WHEN count(median_household_income) > 0 THEN
           CAST((2 * sum(CAST(median_household_income AS BIGINT)) + count(median_household_income)) // (2 * count(median_household_income)) AS DOUBLE) END AS avg_median_income,
       CASE WHEN count(pct_uninsured) > 0 THEN (CASE WHEN sum(CAST(pct_uninsured * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(pct_uninsured * 100 AS BIGINT)) + count(pct_uninsured)) // (2 * count(pct_uninsured)) ELSE -((-2 * sum(CAST(pct_uninsured * 100 AS BIGINT)) + count(pct_uninsured)) // (2 * count(pct_uninsured))) END) / 100.0 END AS avg_pct_uninsured
FROM fact_acs
WHERE population_size_category IS NOT NULL
  AND measure_id IN ('DIABETES', 'OBESITY', 'CSMOKING', 'LPA', 'DEPRESSION', 'CHECKUP')
GROUP BY population_size_category
