SELECT county_fips, county_name, state_abbr, prevalence_pct,
       (CASE WHEN s_h >= 0 THEN (2 * s_h + n_v) // (2 * n_v) ELSE -((-2 * s_h + n_v) // (2 * n_v)) END) / 100.0 AS state_avg_pct,
       CAST(round(sd, 2) AS DOUBLE) AS state_stddev,
       CAST(round(z, 2) AS DOUBLE) AS z_score,
       median_household_income, pct_uninsured, total_population
FROM (
    SELECT f.*, s.mean, s.sd, s.s_h, s.n_v, (CAST(f.prevalence_pct AS DECIMAL(18, 6)) - s.mean) / s.sd AS z
    FROM fact_acs f
    JOIN (
        SELECT state_abbr, CAST(sum(prevalence_pct) AS DECIMAL(18, 2)) / CAST(count(prevalence_pct) AS DECIMAL(18, 0)) AS mean,
               sum(CAST(prevalence_pct * 100 AS BIGINT)) AS s_h, count(prevalence_pct) AS n_v,
               CAST(stddev_samp(CAST(prevalence_pct AS DOUBLE)) AS DECIMAL(18, 12)) AS sd
        FROM fact_acs WHERE measure_id = 'DIABETES' AND state_abbr <> 'US'
        GROUP BY state_abbr
    ) s USING (state_abbr)
    WHERE f.measure_id = 'DIABETES' AND f.state_abbr <> 'US' AND f.prevalence_pct IS NOT NULL AND s.sd <> 0
)
WHERE z >= 1.5
ORDER BY z DESC, county_fips
