, per AS (
    SELECT county_fips, measure_id, CAST(max(prevalence_pct) AS DOUBLE) AS v
    FROM fact_acs GROUP BY county_fips, measure_id
), codes AS (
    SELECT DISTINCT measure_id FROM fact_acs
), pairs AS (
    SELECT a.measure_id AS measure_a, b.measure_id AS measure_b FROM codes a JOIN codes b ON a.measure_id < b.measure_id
), joined AS (
    SELECT x.measure_id AS measure_a, y.measure_id AS measure_b, x.v AS xv, y.v AS yv
    FROM per x JOIN per y ON x.county_fips = y.county_fips AND x.measure_id < y.measure_id
    WHERE x.v IS NOT NULL AND y.v IS NOT NULL
), stats AS (
    SELECT measure_a, measure_b, count(*) AS n, corr(xv, yv) AS r, var_pop(xv) AS va, var_pop(yv) AS vb
    FROM joined GROUP BY measure_a, measure_b
)
SELECT p.measure_a, p.measure_b, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND s.va > 0 AND s.vb > 0 THEN s.r END AS r
FROM pairs p LEFT JOIN stats s USING (measure_a, measure_b)
