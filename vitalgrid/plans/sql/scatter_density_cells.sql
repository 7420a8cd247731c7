-- Each point lies in one cell of every level (sides 128, 64 ... 0.5); it belongs to the first that does not split.
, points AS (
    SELECT row_number() OVER () AS point, measure_id, pct_uninsured AS x, prevalence_pct AS y
    FROM fact_acs WHERE pct_uninsured BETWEEN 0 AND 100 AND prevalence_pct BETWEEN 0 AND 100
), placed AS (
    SELECT p.*, side, floor(x / side) * side AS x_from, floor(y / side) * side AS y_from
    FROM points p, (SELECT 128.0::DOUBLE / (1 << i) AS side FROM range(9) levels(i))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY measure_id, side, x_from, y_from) AS here,
           count(*) OVER (PARTITION BY measure_id, side) AS n
    FROM placed
), chosen AS (
    SELECT * FROM counted WHERE here * 100 <= n OR side = 0.5
    QUALIFY row_number() OVER (PARTITION BY point ORDER BY side DESC) = 1
)
SELECT measure_id, x_from, y_from, side, count(*) AS points,
       (2 * CAST(sum(x) * 100 AS BIGINT) + count(*)) // (2 * count(*)) / 100.0 AS avg_uninsured_pct,
       (2 * CAST(sum(y) * 100 AS BIGINT) + count(*)) // (2 * count(*)) / 100.0 AS avg_prevalence_pct
FROM chosen GROUP BY measure_id, x_from, y_from, side
