, s AS (
    SELECT state_abbr, measure_id, sum(CAST(prevalence_pct * 100 AS BIGINT)) AS sh, count(prevalence_pct) AS sn
    FROM fact_acs GROUP BY state_abbr, measure_id
), nat AS (
    SELECT measure_id, sum(CAST(prevalence_pct * 100 AS BIGINT)) AS nh, count(prevalence_pct) AS nn
    FROM fact_acs GROUP BY measure_id
), j AS (
    SELECT f.county_fips, f.county_name, f.state_abbr, f.measure_id, f.prevalence_pct,
           CAST(f.prevalence_pct * 100 AS BIGINT) AS vh, s.sh, s.sn, nat.nh, nat.nn
    FROM fact_acs f JOIN s USING (state_abbr, measure_id) JOIN nat USING (measure_id)
)
-- every figure is a ratio of integers in hundredths: num / den rounded half away from zero
SELECT county_fips, county_name, state_abbr, measure_id, prevalence_pct,
       CASE WHEN sn > 0 THEN (CASE WHEN sh >= 0 THEN (2 * sh + sn) // (2 * sn) ELSE -((-2 * sh + sn) // (2 * sn)) END) / 100.0 END AS state_avg_pct,
       CASE WHEN nn > 0 THEN (CASE WHEN nh >= 0 THEN (2 * nh + nn) // (2 * nn) ELSE -((-2 * nh + nn) // (2 * nn)) END) / 100.0 END AS national_avg_pct,
       CASE WHEN sn > 0 AND vh IS NOT NULL THEN
           (CASE WHEN vh * sn - sh >= 0 THEN (2 * (vh * sn - sh) + sn) // (2 * sn)
                 ELSE -((-2 * (vh * sn - sh) + sn) // (2 * sn)) END) / 100.0 END AS diff_vs_state,
       CASE WHEN nn > 0 AND vh IS NOT NULL THEN
           (CASE WHEN vh * nn - nh >= 0 THEN (2 * (vh * nn - nh) + nn) // (2 * nn)
                 ELSE -((-2 * (vh * nn - nh) + nn) // (2 * nn)) END) / 100.0 END AS diff_vs_nation
FROM j
