SELECT measure_id,
       CASE WHEN grouping(state_abbr) + grouping(income_quartile) + grouping(population_size_category) = 3 THEN 'nation'
            ELSE concat_ws(',', CASE WHEN grouping(state_abbr) = 0 THEN 'state_abbr' END,
                                CASE WHEN grouping(income_quartile) = 0 THEN 'income_quartile' END,
                                CASE WHEN grouping(population_size_category) = 0 THEN 'population_size_category' END) END AS level,
       state_abbr, income_quartile, population_size_category,
       count(DISTINCT county_fips) AS county_count, count(prevalence_pct) AS value_count,
       CAST(sum(prevalence_pct) AS DECIMAL(16, 2)) AS sum_pct,
       CAST(round(CAST(avg(CAST(prevalence_pct AS DOUBLE)) AS DECIMAL(18, 10)), 2) AS DOUBLE) AS avg_pct,
       CAST(round(CAST(stddev_samp(CAST(prevalence_pct AS DOUBLE)) AS DECIMAL(18, 10)), 2) AS DOUBLE) AS stddev_pct,
       min(prevalence_pct) AS min_pct, max(prevalence_pct) AS max_pct,
       CAST(round(CAST(CAST(sum(prevalence_pct * population_18_plus) AS DOUBLE)
           / nullif(sum(CASE WHEN prevalence_pct IS NOT NULL THEN population_18_plus END), 0) AS DECIMAL(18, 10)), 2) AS DOUBLE)
           AS weighted_avg_pct
FROM fact_acs
GROUP BY measure_id, CUBE (state_abbr, income_quartile, population_size_category)
