, kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY locationid, measureid, year
                                     ORDER BY updated_at DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
        FROM raw_measures
        WHERE locationid IS NOT NULL AND NOT regexp_matches(locationid, '^0*59$') AND year IN (2022, 2023)
    ) WHERE rn = 1
), pivoted AS (
    SELECT locationid AS county_fips, measureid AS measure_id,
           max(stateabbr) FILTER (WHERE year = 2023) AS state_abbr,
           TRY_CAST(max(data_value) FILTER (WHERE year = 2022) AS DECIMAL(6, 2)) AS value_y0,
           TRY_CAST(max(data_value) FILTER (WHERE year = 2023) AS DECIMAL(6, 2)) AS value_y1
    FROM kept GROUP BY locationid, measureid
)
SELECT county_fips, measure_id, state_abbr, value_y0, value_y1, CAST(value_y1 - value_y0 AS DECIMAL(7, 2)) AS change,
       CASE WHEN value_y0 <> 0 THEN CAST(round(CAST(value_y1 - value_y0 AS DECIMAL(18, 2)) * 100 / value_y0, 2) AS DOUBLE) END AS pct_change
FROM pivoted
WHERE value_y0 IS NOT NULL AND value_y1 IS NOT NULL
