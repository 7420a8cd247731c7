, g AS (
    SELECT measure_id,
           sum(CAST(prevalence_pct * 100 AS BIGINT)) FILTER (WHERE income_quartile = 1) AS h1,
           count(prevalence_pct) FILTER (WHERE income_quartile = 1) AS n1,
           sum(CAST(prevalence_pct * 100 AS BIGINT)) FILTER (WHERE income_quartile = 4) AS h4,
           count(prevalence_pct) FILTER (WHERE income_quartile = 4) AS n4
    FROM fact_acs WHERE income_quartile IN (1, 4)
    GROUP BY measure_id
    HAVING count(prevalence_pct) FILTER (WHERE income_quartile = 1) > 0
       AND count(prevalence_pct) FILTER (WHERE income_quartile = 4) > 0
)
-- q1 - q4 = (h1 n4 - h4 n1) / (n1 n4) hundredths; relative gap = 100 (h1 n4 - h4 n1) / (h4 n1) percent
SELECT 'income_quartile' AS segment, measure_id,
       (CASE WHEN h1 >= 0 THEN (2 * h1 + n1) // (2 * n1) ELSE -((-2 * h1 + n1) // (2 * n1)) END) / 100.0 AS q1_avg_pct,
       (CASE WHEN h4 >= 0 THEN (2 * h4 + n4) // (2 * n4) ELSE -((-2 * h4 + n4) // (2 * n4)) END) / 100.0 AS q4_avg_pct,
       (CASE WHEN h1 * n4 - h4 * n1 >= 0 THEN (2 * (h1 * n4 - h4 * n1) + n1 * n4) // (2 * n1 * n4)
             ELSE -((-2 * (h1 * n4 - h4 * n1) + n1 * n4) // (2 * n1 * n4)) END) / 100.0 AS absolute_gap,
       CASE WHEN h4 <> 0 THEN
           (CASE WHEN (h1 * n4 - h4 * n1) * h4 >= 0
                 THEN (2 * 10000 * abs(h1 * n4 - h4 * n1) + abs(h4 * n1)) // (2 * abs(h4 * n1))
                 ELSE -((2 * 10000 * abs(h1 * n4 - h4 * n1) + abs(h4 * n1)) // (2 * abs(h4 * n1))) END) / 100.0
       END AS relative_gap_pct
FROM g
