, kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY locationid, measureid, year
                                     ORDER BY updated_at DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
        FROM raw_measures
        WHERE locationid IS NOT NULL AND NOT regexp_matches(locationid, '^0*59$')
    ) WHERE rn = 1
), valued AS (
    SELECT *, TRY_CAST(data_value AS DECIMAL(6, 2)) AS v FROM kept
)
SELECT stateabbr AS state_abbr, measureid AS measure_id, year AS data_year,
       count(DISTINCT locationid) AS county_count, count(v) AS counties_with_value,
       CASE WHEN count(v) > 0 THEN
           (CASE WHEN sum(CAST(v * 100 AS BIGINT)) >= 0
                 THEN (2 * sum(CAST(v * 100 AS BIGINT)) + count(v)) // (2 * count(v))
                 ELSE -((-2 * sum(CAST(v * 100 AS BIGINT)) + count(v)) // (2 * count(v))) END) / 100.0
       END AS avg_value
FROM valued
GROUP BY stateabbr, measureid, year
