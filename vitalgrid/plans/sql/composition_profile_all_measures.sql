SELECT racial_composition_group, measure_id, count(DISTINCT county_fips) AS county_count,
       CASE WHEN count(prevalence_pct) > 0 THEN (CASE WHEN sum(CAST(prevalence_pct * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct)) ELSE -((-2 * sum(CAST(prevalence_pct * 100 AS BIGINT)) + count(prevalence_pct)) // (2 * count(prevalence_pct))) END) / 100.0 END AS avg_prevalence_pct
FROM (
    SELECT f.*, CASE WHEN k.pct_hispanic >= 50 THEN 'Majority Hispanic'
                     WHEN k.pct_black >= 30 THEN 'High Black share (≥30%)'
                     WHEN k.pct_white >= 75 THEN 'Majority White (≥75%)'
                     ELSE 'Mixed / Other' END AS racial_composition_group
    FROM fact_acs f JOIN dim_county_demographics k ON f.county_fips = k.county_fips
)
GROUP BY racial_composition_group, measure_id
