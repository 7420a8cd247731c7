SELECT uninsured_quartile,
       CAST(round(avg(prevalence_pct) FILTER (WHERE measure_id = 'CHECKUP'), 2) AS DOUBLE) AS avg_annual_checkup_pct,
       CAST(round(avg(prevalence_pct) FILTER (WHERE measure_id = 'DENTAL'), 2) AS DOUBLE) AS avg_dental_visit_pct,
       CAST(round(avg(prevalence_pct) FILTER (WHERE measure_id = 'MAMMOUSE'), 2) AS DOUBLE) AS avg_mammography_pct,
       CAST(round(avg(prevalence_pct) FILTER (WHERE measure_id = 'COLON_SCREEN'), 2) AS DOUBLE) AS avg_colorectal_screen_pct,
       CAST(round(avg(prevalence_pct) FILTER (WHERE measure_id = 'CHOLSCREEN'), 2) AS DOUBLE) AS avg_cholesterol_screen_pct,
       count(DISTINCT county_fips) AS county_count
FROM fact_acs
WHERE uninsured_quartile IS NOT NULL AND measure_id IN ('CHECKUP', 'DENTAL', 'MAMMOUSE', 'COLON_SCREEN', 'CHOLSCREEN')
GROUP BY uninsured_quartile
ORDER BY uninsured_quartile
