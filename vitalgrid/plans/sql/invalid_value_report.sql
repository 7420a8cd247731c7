, mkeys AS (
    SELECT *, coalesce(locationid, '') || '|' || coalesce(measureid, '') || '|' || coalesce(CAST(year AS VARCHAR), '') AS row_key
    FROM raw_measures
), dkeys AS (
    SELECT *, coalesce(fips, '') AS row_key FROM raw_demographics_shares
), pct AS (
    UNPIVOT (SELECT row_key, pct_uninsured, pct_65_plus, pct_below_poverty, pct_white, pct_black, pct_asian, pct_hispanic FROM dkeys)
    ON pct_uninsured, pct_65_plus, pct_below_poverty, pct_white, pct_black, pct_asian, pct_hispanic
    INTO NAME column_name VALUE v
)
SELECT 'measures' AS table_name, 'key_format' AS rule, 'locationid' AS column_name, row_key, locationid AS value
FROM mkeys, id_width
WHERE locationid IS NOT NULL AND NOT regexp_full_match(locationid, '[0-9]{' || id_width.w || '}')
UNION ALL
SELECT 'measures', 'value_range', 'data_value', row_key, CAST(data_value AS VARCHAR)
FROM mkeys WHERE data_value < 0 OR data_value > 100
UNION ALL
SELECT 'demographics', 'key_format', 'fips', row_key, fips
FROM dkeys, id_width
WHERE fips IS NOT NULL AND NOT regexp_full_match(fips, '[0-9]{' || id_width.w || '}')
UNION ALL
SELECT 'demographics', 'positive', 'median_household_income', row_key, CAST(median_household_income AS VARCHAR)
FROM dkeys WHERE median_household_income <= 0
UNION ALL
SELECT 'demographics', 'pct_range', column_name, row_key, CAST(v AS VARCHAR)
FROM pct WHERE v < 0 OR v > 100
