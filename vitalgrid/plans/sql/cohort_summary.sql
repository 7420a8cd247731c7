SELECT 'DIABETES' AS measure_id,
       count(DISTINCT county_fips) FILTER (WHERE coalesce(uninsured_quartile = 4 AND income_quartile = 1, false)) AS cohort_counties,
       CASE WHEN c_n > 0 THEN (2 * c_h + c_n) // (2 * c_n) / 100.0 END AS cohort_avg_pct,
       count(DISTINCT county_fips) AS national_counties,
       CASE WHEN n_n > 0 THEN (2 * n_h + n_n) // (2 * n_n) / 100.0 END AS national_avg_pct,
       CAST(round(c_mean - n_mean, 2) AS DOUBLE) AS difference
FROM (
    SELECT *,
        CAST(sum(prevalence_pct) FILTER (WHERE coalesce(uninsured_quartile = 4 AND income_quartile = 1, false)) OVER () AS DECIMAL(18, 2))
            / CAST(nullif(count(prevalence_pct) FILTER (WHERE coalesce(uninsured_quartile = 4 AND income_quartile = 1, false)) OVER (), 0) AS DECIMAL(18, 0)) AS c_mean,
        CAST(sum(prevalence_pct) OVER () AS DECIMAL(18, 2)) / CAST(nullif(count(prevalence_pct) OVER (), 0) AS DECIMAL(18, 0)) AS n_mean
        , sum(CAST(prevalence_pct * 100 AS BIGINT)) FILTER (WHERE coalesce(uninsured_quartile = 4 AND income_quartile = 1, false)) OVER () AS c_h
        , count(prevalence_pct) FILTER (WHERE coalesce(uninsured_quartile = 4 AND income_quartile = 1, false)) OVER () AS c_n
        , sum(CAST(prevalence_pct * 100 AS BIGINT)) OVER () AS n_h
        , count(prevalence_pct) OVER () AS n_n
    FROM fact_acs WHERE measure_id = 'DIABETES'
)
GROUP BY c_mean, n_mean, c_h, c_n, n_h, n_n
