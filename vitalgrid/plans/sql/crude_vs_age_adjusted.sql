, raw_crude AS (
    SELECT
        TRY_CAST(trim(year) AS BIGINT) AS year, stateabbr, statedesc, locationname, datasource, category, measure,
        data_value_unit, data_value_type,
        CASE WHEN NOT isnan(TRY_CAST(trim(data_value) AS DOUBLE)) THEN TRY_CAST(trim(data_value) AS DOUBLE) END AS data_value,
        data_value_footnote_symbol, data_value_footnote,
        CASE WHEN NOT isnan(TRY_CAST(trim(low_confidence_limit) AS DOUBLE)) THEN TRY_CAST(trim(low_confidence_limit) AS DOUBLE) END AS low_confidence_limit,
        CASE WHEN NOT isnan(TRY_CAST(trim(high_confidence_limit) AS DOUBLE)) THEN TRY_CAST(trim(high_confidence_limit) AS DOUBLE) END AS high_confidence_limit,
        CASE WHEN NOT isnan(TRY_CAST(trim(totalpopulation) AS DOUBLE)) THEN TRY_CAST(trim(totalpopulation) AS DOUBLE) END AS totalpopulation,
        CASE WHEN NOT isnan(TRY_CAST(trim(totalpop18plus) AS DOUBLE)) THEN TRY_CAST(trim(totalpop18plus) AS DOUBLE) END AS totalpop18plus,
        CASE WHEN length(locationid) < id_width.w THEN lpad(locationid, id_width.w, '0') ELSE locationid END AS locationid,
        categoryid, measureid, datavaluetypeid, short_question_text, geolocation, updated_at
    FROM places_raw, id_width
    WHERE datavaluetypeid = 'CrdPrv'
),
stg_crude AS (
    SELECT
        locationid AS county_fips, locationname AS county_name, stateabbr AS state_abbr, statedesc AS state_name,
        CAST(year AS INTEGER) AS data_year, category AS measure_category, categoryid AS category_id,
        measure AS measure_name, measureid AS measure_id, short_question_text AS measure_short,
        datasource AS data_source,
        TRY_CAST(data_value AS DECIMAL(6, 2)) AS prevalence_pct,
        TRY_CAST(low_confidence_limit AS DECIMAL(6, 2)) AS ci_low,
        TRY_CAST(high_confidence_limit AS DECIMAL(6, 2)) AS ci_high,
        data_value_unit AS value_unit, datavaluetypeid AS value_type_id,
        TRY_CAST(round(totalpopulation) AS INTEGER) AS total_population,
        TRY_CAST(round(totalpop18plus) AS INTEGER) AS population_18_plus
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY locationid, measureid
            ORDER BY year DESC NULLS LAST, updated_at DESC NULLS LAST, data_value DESC NULLS LAST,
                locationname DESC NULLS LAST, stateabbr DESC NULLS LAST, statedesc DESC NULLS LAST,
                category DESC NULLS LAST, categoryid DESC NULLS LAST, measure DESC NULLS LAST,
                short_question_text DESC NULLS LAST, datasource DESC NULLS LAST,
                low_confidence_limit DESC NULLS LAST, high_confidence_limit DESC NULLS LAST,
                data_value_unit DESC NULLS LAST, datavaluetypeid DESC NULLS LAST,
                totalpopulation DESC NULLS LAST, totalpop18plus DESC NULLS LAST
        ) AS rn
        FROM raw_crude
        WHERE locationid IS NOT NULL AND NOT regexp_matches(locationid, '^0*59$')
    )
    WHERE rn = 1
),
raw_adjusted AS (
    SELECT
        TRY_CAST(trim(year) AS BIGINT) AS year, stateabbr, statedesc, locationname, datasource, category, measure,
        data_value_unit, data_value_type,
        CASE WHEN NOT isnan(TRY_CAST(trim(data_value) AS DOUBLE)) THEN TRY_CAST(trim(data_value) AS DOUBLE) END AS data_value,
        data_value_footnote_symbol, data_value_footnote,
        CASE WHEN NOT isnan(TRY_CAST(trim(low_confidence_limit) AS DOUBLE)) THEN TRY_CAST(trim(low_confidence_limit) AS DOUBLE) END AS low_confidence_limit,
        CASE WHEN NOT isnan(TRY_CAST(trim(high_confidence_limit) AS DOUBLE)) THEN TRY_CAST(trim(high_confidence_limit) AS DOUBLE) END AS high_confidence_limit,
        CASE WHEN NOT isnan(TRY_CAST(trim(totalpopulation) AS DOUBLE)) THEN TRY_CAST(trim(totalpopulation) AS DOUBLE) END AS totalpopulation,
        CASE WHEN NOT isnan(TRY_CAST(trim(totalpop18plus) AS DOUBLE)) THEN TRY_CAST(trim(totalpop18plus) AS DOUBLE) END AS totalpop18plus,
        CASE WHEN length(locationid) < id_width.w THEN lpad(locationid, id_width.w, '0') ELSE locationid END AS locationid,
        categoryid, measureid, datavaluetypeid, short_question_text, geolocation, updated_at
    FROM places_raw, id_width
    WHERE datavaluetypeid = 'AgeAdjPrv'
),
stg_adjusted AS (
    SELECT
        locationid AS county_fips, locationname AS county_name, stateabbr AS state_abbr, statedesc AS state_name,
        CAST(year AS INTEGER) AS data_year, category AS measure_category, categoryid AS category_id,
        measure AS measure_name, measureid AS measure_id, short_question_text AS measure_short,
        datasource AS data_source,
        TRY_CAST(data_value AS DECIMAL(6, 2)) AS prevalence_pct,
        TRY_CAST(low_confidence_limit AS DECIMAL(6, 2)) AS ci_low,
        TRY_CAST(high_confidence_limit AS DECIMAL(6, 2)) AS ci_high,
        data_value_unit AS value_unit, datavaluetypeid AS value_type_id,
        TRY_CAST(round(totalpopulation) AS INTEGER) AS total_population,
        TRY_CAST(round(totalpop18plus) AS INTEGER) AS population_18_plus
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY locationid, measureid
            ORDER BY year DESC NULLS LAST, updated_at DESC NULLS LAST, data_value DESC NULLS LAST,
                locationname DESC NULLS LAST, stateabbr DESC NULLS LAST, statedesc DESC NULLS LAST,
                category DESC NULLS LAST, categoryid DESC NULLS LAST, measure DESC NULLS LAST,
                short_question_text DESC NULLS LAST, datasource DESC NULLS LAST,
                low_confidence_limit DESC NULLS LAST, high_confidence_limit DESC NULLS LAST,
                data_value_unit DESC NULLS LAST, datavaluetypeid DESC NULLS LAST,
                totalpopulation DESC NULLS LAST, totalpop18plus DESC NULLS LAST
        ) AS rn
        FROM raw_adjusted
        WHERE locationid IS NOT NULL AND NOT regexp_matches(locationid, '^0*59$')
    )
    WHERE rn = 1
)
SELECT c.county_fips, c.measure_id, c.state_abbr, c.data_year AS crude_year, a.data_year AS adjusted_year,
       c.prevalence_pct AS crude_pct, a.prevalence_pct AS age_adjusted_pct,
       CAST(a.prevalence_pct - c.prevalence_pct AS DECIMAL(7, 2)) AS difference
FROM stg_crude c JOIN stg_adjusted a ON c.county_fips = a.county_fips AND c.measure_id = a.measure_id
