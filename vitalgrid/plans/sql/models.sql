-- Model chain over the landed tables: raw measures, raw demographics,
-- staged models, dimension and fact. Each reference query below selects
-- from these common table expressions.
WITH
id_width AS (
    SELECT CASE WHEN max(length(trim(locationid))) > 5 THEN 9 ELSE 5 END AS w FROM places_raw
),
raw_measures AS (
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
stg_measures AS (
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
        FROM raw_measures
        WHERE locationid IS NOT NULL AND NOT regexp_matches(locationid, '^0*59$')
    )
    WHERE rn = 1
),
detail_parsed AS (
    SELECT
        (CASE WHEN length(state) < 2 THEN lpad(state, 2, '0') ELSE state END)
            || (CASE WHEN length(county) < id_width.w - 2 THEN lpad(county, id_width.w - 2, '0') ELSE county END) AS fips,
        NAME, state, county,
        CASE WHEN TRY_CAST(trim(B01003_001E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01003_001E) AS DOUBLE) END AS total_population,
        CASE WHEN TRY_CAST(trim(B19013_001E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B19013_001E) AS DOUBLE) END AS median_household_income,
        CASE WHEN TRY_CAST(trim(B01002_001E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01002_001E) AS DOUBLE) END AS median_age,
        CASE WHEN TRY_CAST(trim(B02001_002E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B02001_002E) AS DOUBLE) END AS pop_white_alone,
        CASE WHEN TRY_CAST(trim(B02001_003E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B02001_003E) AS DOUBLE) END AS pop_black_alone,
        CASE WHEN TRY_CAST(trim(B02001_005E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B02001_005E) AS DOUBLE) END AS pop_asian_alone,
        CASE WHEN TRY_CAST(trim(B03002_012E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B03002_012E) AS DOUBLE) END AS pop_hispanic_latino,
        CASE WHEN TRY_CAST(trim(B01001_020E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_020E) AS DOUBLE) END AS male_65_66,
        CASE WHEN TRY_CAST(trim(B01001_021E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_021E) AS DOUBLE) END AS male_67_69,
        CASE WHEN TRY_CAST(trim(B01001_022E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_022E) AS DOUBLE) END AS male_70_74,
        CASE WHEN TRY_CAST(trim(B01001_023E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_023E) AS DOUBLE) END AS male_75_79,
        CASE WHEN TRY_CAST(trim(B01001_024E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_024E) AS DOUBLE) END AS male_80_84,
        CASE WHEN TRY_CAST(trim(B01001_025E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_025E) AS DOUBLE) END AS male_85_plus,
        CASE WHEN TRY_CAST(trim(B01001_044E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_044E) AS DOUBLE) END AS female_65_66,
        CASE WHEN TRY_CAST(trim(B01001_045E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_045E) AS DOUBLE) END AS female_67_69,
        CASE WHEN TRY_CAST(trim(B01001_046E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_046E) AS DOUBLE) END AS female_70_74,
        CASE WHEN TRY_CAST(trim(B01001_047E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_047E) AS DOUBLE) END AS female_75_79,
        CASE WHEN TRY_CAST(trim(B01001_048E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_048E) AS DOUBLE) END AS female_80_84,
        CASE WHEN TRY_CAST(trim(B01001_049E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B01001_049E) AS DOUBLE) END AS female_85_plus,
        CASE WHEN TRY_CAST(trim(B17001_001E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B17001_001E) AS DOUBLE) END AS poverty_universe,
        CASE WHEN TRY_CAST(trim(B17001_002E) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(B17001_002E) AS DOUBLE) END AS pop_below_poverty
    FROM acs_detail_raw, id_width
),
profile_parsed AS (
    SELECT
        (CASE WHEN length(state) < 2 THEN lpad(state, 2, '0') ELSE state END)
            || (CASE WHEN length(county) < id_width.w - 2 THEN lpad(county, id_width.w - 2, '0') ELSE county END) AS pfips,
        CASE WHEN TRY_CAST(trim(DP03_0099PE) AS DOUBLE) >= -99999900 THEN TRY_CAST(trim(DP03_0099PE) AS DOUBLE) END AS pct_uninsured
    FROM acs_profile_raw, id_width
),
raw_demographics AS (
    SELECT d.*, p.pct_uninsured,
        coalesce(male_65_66, 0) + coalesce(male_67_69, 0) + coalesce(male_70_74, 0) + coalesce(male_75_79, 0)
            + coalesce(male_80_84, 0) + coalesce(male_85_plus, 0) + coalesce(female_65_66, 0)
            + coalesce(female_67_69, 0) + coalesce(female_70_74, 0) + coalesce(female_75_79, 0)
            + coalesce(female_80_84, 0) + coalesce(female_85_plus, 0) AS pop_65_plus
    FROM detail_parsed d LEFT JOIN profile_parsed p ON d.fips = p.pfips
),
raw_demographics_shares AS (
    SELECT *,
        round_even(pop_65_plus / nullif(total_population, 0) * 100 * 100, 0) / 100 AS pct_65_plus,
        round_even(pop_below_poverty / nullif(poverty_universe, 0) * 100 * 100, 0) / 100 AS pct_below_poverty,
        round_even(pop_white_alone / nullif(total_population, 0) * 100 * 100, 0) / 100 AS pct_white,
        round_even(pop_black_alone / nullif(total_population, 0) * 100 * 100, 0) / 100 AS pct_black,
        round_even(pop_asian_alone / nullif(total_population, 0) * 100 * 100, 0) / 100 AS pct_asian,
        round_even(pop_hispanic_latino / nullif(total_population, 0) * 100 * 100, 0) / 100 AS pct_hispanic
    FROM raw_demographics
),
stg_demographics AS (
    SELECT
        fips AS county_fips, split_part(NAME, ', ', 1) AS county_name, split_part(NAME, ', ', 2) AS state_name,
        state AS state_fips, county AS county_fips_3, 2022 AS acs_year,
        TRY_CAST(round(total_population) AS INTEGER) AS total_population,
        TRY_CAST(median_age AS DECIMAL(5, 1)) AS median_age,
        TRY_CAST(round(median_household_income) AS INTEGER) AS median_household_income,
        TRY_CAST(pct_below_poverty AS DECIMAL(5, 2)) AS pct_below_poverty,
        TRY_CAST(pct_uninsured AS DECIMAL(5, 2)) AS pct_uninsured,
        TRY_CAST(round(pop_65_plus) AS INTEGER) AS pop_65_plus,
        TRY_CAST(pct_65_plus AS DECIMAL(5, 2)) AS pct_65_plus,
        TRY_CAST(pct_white AS DECIMAL(5, 2)) AS pct_white,
        TRY_CAST(pct_black AS DECIMAL(5, 2)) AS pct_black,
        TRY_CAST(pct_asian AS DECIMAL(5, 2)) AS pct_asian,
        TRY_CAST(pct_hispanic AS DECIMAL(5, 2)) AS pct_hispanic,
        TRY_CAST(round(pop_white_alone) AS INTEGER) AS pop_white_alone,
        TRY_CAST(round(pop_black_alone) AS INTEGER) AS pop_black_alone,
        TRY_CAST(round(pop_asian_alone) AS INTEGER) AS pop_asian_alone,
        TRY_CAST(round(pop_hispanic_latino) AS INTEGER) AS pop_hispanic_latino
    FROM raw_demographics_shares
),
dim_county_demographics AS (
    SELECT
        county_fips, county_name, state_name, state_fips, acs_year, total_population, median_age,
        median_household_income, pct_below_poverty, pct_uninsured, pop_65_plus, pct_65_plus, pct_white, pct_black,
        pct_asian, pct_hispanic, pop_white_alone, pop_black_alone, pop_asian_alone, pop_hispanic_latino,
        CAST(ntile(4) OVER (ORDER BY median_household_income ASC NULLS LAST, county_fips) AS INTEGER) AS income_quartile,
        CAST(ntile(4) OVER (ORDER BY pct_uninsured ASC NULLS LAST, county_fips) AS INTEGER) AS uninsured_quartile,
        CAST(ntile(4) OVER (ORDER BY pct_below_poverty ASC NULLS LAST, county_fips) AS INTEGER) AS poverty_quartile,
        CAST(ntile(4) OVER (ORDER BY total_population ASC NULLS LAST, county_fips) AS INTEGER) AS population_quartile,
        CASE WHEN total_population < 25000 THEN 'Rural (<25k)'
             WHEN total_population < 100000 THEN 'Small (25k–100k)'
             WHEN total_population < 500000 THEN 'Mid-size (100k–500k)'
             WHEN total_population < 1000000 THEN 'Large (500k–1M)'
             ELSE 'Metro (1M+)' END AS population_size_category
    FROM stg_demographics
),
enriched AS (
    SELECT
        m.county_fips, m.county_name, m.state_abbr, m.state_name, m.data_year, m.measure_category, m.category_id,
        m.measure_name, m.measure_id, m.measure_short, m.prevalence_pct, m.ci_low, m.ci_high, m.total_population,
        m.population_18_plus, d.median_age, d.median_household_income, d.pct_uninsured, d.pct_65_plus,
        d.pct_below_poverty, d.pct_white, d.pct_black, d.pct_asian, d.pct_hispanic, d.pop_white_alone,
        d.pop_black_alone, d.pop_asian_alone, d.pop_hispanic_latino, d.county_fips IS NOT NULL AS has_acs_data
    FROM stg_measures m LEFT JOIN stg_demographics d ON m.county_fips = d.county_fips
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY measure_id ORDER BY prevalence_pct ASC NULLS LAST) AS _nr,
        count(*) OVER (PARTITION BY measure_id) AS _nn,
        rank() OVER (PARTITION BY state_abbr, measure_id ORDER BY prevalence_pct ASC NULLS LAST) AS _sr,
        count(*) OVER (PARTITION BY state_abbr, measure_id) AS _sn
    FROM enriched
),
fct_county_health_metrics AS (
    SELECT
        r.county_fips, r.measure_id, r.county_name, r.state_abbr, r.state_name, r.data_year, r.measure_category,
        r.measure_name, r.measure_short, r.prevalence_pct, r.ci_low, r.ci_high, r.total_population,
        r.population_18_plus, r.median_household_income, r.pct_uninsured, r.pct_below_poverty, r.pct_65_plus,
        r.median_age, r.pct_white, r.pct_black, r.pct_asian, r.pct_hispanic,
        CAST(CASE WHEN _nn = 1 THEN 0 ELSE (2000 * (_nr - 1) + (_nn - 1)) // (2 * (_nn - 1)) END / 10 AS DECIMAL(4, 1)) AS national_pct_rank,
        CAST(CASE WHEN _sn = 1 THEN 0 ELSE (2000 * (_sr - 1) + (_sn - 1)) // (2 * (_sn - 1)) END / 10 AS DECIMAL(4, 1)) AS state_pct_rank,
        k.income_quartile, k.uninsured_quartile, k.poverty_quartile, k.population_quartile,
        k.population_size_category, r.has_acs_data
    FROM ranked r LEFT JOIN dim_county_demographics k ON r.county_fips = k.county_fips
),
fact_acs AS (
    SELECT * FROM fct_county_health_metrics WHERE has_acs_data
)
