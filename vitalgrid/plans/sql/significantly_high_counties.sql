SELECT f.measure_id, county_fips, county_name, state_abbr, prevalence_pct, ci_low, ci_high,
       CAST(round(n.mean, 2) AS DOUBLE) AS national_avg_pct
FROM fact_acs f
JOIN (SELECT measure_id, CAST(sum(prevalence_pct) AS DECIMAL(18, 2)) / CAST(count(prevalence_pct) AS DECIMAL(18, 0)) AS mean
      FROM fact_acs GROUP BY measure_id) n ON f.measure_id = n.measure_id
WHERE ci_low IS NOT NULL AND ci_low > n.mean
