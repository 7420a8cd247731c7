, demo AS (
    SELECT fips, NAME, state, county, total_population, median_age, median_household_income, pct_uninsured,
           pct_65_plus, pct_below_poverty, pct_white, pct_black, pct_asian, pct_hispanic, pop_white_alone,
           pop_black_alone, pop_asian_alone, pop_hispanic_latino, male_65_66, male_67_69, male_70_74, male_75_79,
           male_80_84, male_85_plus, female_65_66, female_67_69, female_70_74, female_75_79, female_80_84,
           female_85_plus, poverty_universe, pop_below_poverty, pop_65_plus
    FROM raw_demographics_shares
), m_nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_measures) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), d_nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM demo) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), counted AS (
    SELECT 'measures' AS table_name, column_name, (SELECT count(*) FROM raw_measures) AS total_rows, null_rows FROM m_nulls
    UNION ALL
    SELECT 'demographics', column_name, (SELECT count(*) FROM demo), null_rows FROM d_nulls
)
SELECT table_name, column_name, total_rows, CAST(null_rows AS BIGINT) AS null_rows,
       CASE WHEN total_rows > 0 THEN null_rows * 100.0 / total_rows END AS null_pct,
       CASE WHEN total_rows > 0 THEN null_rows * 100.0 / total_rows < 5 END AS below_threshold
FROM counted
