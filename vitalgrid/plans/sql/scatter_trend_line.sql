SELECT 'DIABETES' AS measure_id, 'pct_uninsured' AS x_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM (
    SELECT CAST(pct_uninsured AS DOUBLE) AS x, CAST(prevalence_pct AS DOUBLE) AS y
    FROM fact_acs WHERE measure_id = 'DIABETES' AND pct_uninsured IS NOT NULL AND prevalence_pct IS NOT NULL
)
