, wide AS (
    SELECT county_fips,
        max(county_name) AS county_name,
        max(state_abbr) AS state_abbr,
        max(state_name) AS state_name,
        max(total_population) AS total_population,
        max(median_household_income) AS median_household_income,
        max(pct_uninsured) AS pct_uninsured,
        max(pct_below_poverty) AS pct_below_poverty,
        max(pct_65_plus) AS pct_65_plus,
        max(pct_white) AS pct_white,
        max(pct_black) AS pct_black,
        max(pct_hispanic) AS pct_hispanic,
        max(income_quartile) AS income_quartile,
        max(uninsured_quartile) AS uninsured_quartile,
        max(poverty_quartile) AS poverty_quartile,
        max(population_size_category) AS population_size_category,
        max(prevalence_pct) FILTER (WHERE measure_id = 'ACCESS2') AS prev_access2,
        max(prevalence_pct) FILTER (WHERE measure_id = 'ARTHRITIS') AS prev_arthritis,
        max(prevalence_pct) FILTER (WHERE measure_id = 'BINGE') AS prev_binge,
        max(prevalence_pct) FILTER (WHERE measure_id = 'BPHIGH') AS prev_bphigh,
        max(prevalence_pct) FILTER (WHERE measure_id = 'CASTHMA') AS prev_casthma,
        max(prevalence_pct) FILTER (WHERE measure_id = 'CHD') AS prev_chd,
        max(prevalence_pct) FILTER (WHERE measure_id = 'CHECKUP') AS prev_checkup,
        max(prevalence_pct) FILTER (WHERE measure_id = 'COLON_SCREEN') AS prev_colon_screen,
        max(prevalence_pct) FILTER (WHERE measure_id = 'COPD') AS prev_copd,
        max(prevalence_pct) FILTER (WHERE measure_id = 'CSMOKING') AS prev_csmoking,
        max(prevalence_pct) FILTER (WHERE measure_id = 'DENTAL') AS prev_dental,
        max(prevalence_pct) FILTER (WHERE measure_id = 'DEPRESSION') AS prev_depression,
        max(prevalence_pct) FILTER (WHERE measure_id = 'DIABETES') AS prev_diabetes,
        max(prevalence_pct) FILTER (WHERE measure_id = 'GHLTH') AS prev_ghlth,
        max(prevalence_pct) FILTER (WHERE measure_id = 'HIGHCHOL') AS prev_highchol,
        max(prevalence_pct) FILTER (WHERE measure_id = 'LPA') AS prev_lpa,
        max(prevalence_pct) FILTER (WHERE measure_id = 'MAMMOUSE') AS prev_mammouse,
        max(prevalence_pct) FILTER (WHERE measure_id = 'MHLTH') AS prev_mhlth,
        max(prevalence_pct) FILTER (WHERE measure_id = 'OBESITY') AS prev_obesity,
        max(prevalence_pct) FILTER (WHERE measure_id = 'STROKE') AS prev_stroke,
        max(national_pct_rank) FILTER (WHERE measure_id = 'ACCESS2') AS rank_access2,
        max(national_pct_rank) FILTER (WHERE measure_id = 'ARTHRITIS') AS rank_arthritis,
        max(national_pct_rank) FILTER (WHERE measure_id = 'BINGE') AS rank_binge,
        max(national_pct_rank) FILTER (WHERE measure_id = 'BPHIGH') AS rank_bphigh,
        max(national_pct_rank) FILTER (WHERE measure_id = 'CASTHMA') AS rank_casthma,
        max(national_pct_rank) FILTER (WHERE measure_id = 'CHD') AS rank_chd,
        max(national_pct_rank) FILTER (WHERE measure_id = 'CHECKUP') AS rank_checkup,
        max(national_pct_rank) FILTER (WHERE measure_id = 'COLON_SCREEN') AS rank_colon_screen,
        max(national_pct_rank) FILTER (WHERE measure_id = 'COPD') AS rank_copd,
        max(national_pct_rank) FILTER (WHERE measure_id = 'CSMOKING') AS rank_csmoking,
        max(national_pct_rank) FILTER (WHERE measure_id = 'DENTAL') AS rank_dental,
        max(national_pct_rank) FILTER (WHERE measure_id = 'DEPRESSION') AS rank_depression,
        max(national_pct_rank) FILTER (WHERE measure_id = 'DIABETES') AS rank_diabetes,
        max(national_pct_rank) FILTER (WHERE measure_id = 'GHLTH') AS rank_ghlth,
        max(national_pct_rank) FILTER (WHERE measure_id = 'HIGHCHOL') AS rank_highchol,
        max(national_pct_rank) FILTER (WHERE measure_id = 'LPA') AS rank_lpa,
        max(national_pct_rank) FILTER (WHERE measure_id = 'MAMMOUSE') AS rank_mammouse,
        max(national_pct_rank) FILTER (WHERE measure_id = 'MHLTH') AS rank_mhlth,
        max(national_pct_rank) FILTER (WHERE measure_id = 'OBESITY') AS rank_obesity,
        max(national_pct_rank) FILTER (WHERE measure_id = 'STROKE') AS rank_stroke
    FROM fact_acs
    GROUP BY county_fips
)
-- burden index: mean of the core measures present, rounded half to even on the double value
SELECT *,
       round_even((coalesce(CAST(prev_diabetes AS DOUBLE), 0.0) + coalesce(CAST(prev_obesity AS DOUBLE), 0.0) + coalesce(CAST(prev_bphigh AS DOUBLE), 0.0) + coalesce(CAST(prev_chd AS DOUBLE), 0.0) + coalesce(CAST(prev_stroke AS DOUBLE), 0.0) + coalesce(CAST(prev_copd AS DOUBLE), 0.0) + coalesce(CAST(prev_casthma AS DOUBLE), 0.0) + coalesce(CAST(prev_depression AS DOUBLE), 0.0)) / nullif((prev_diabetes IS NOT NULL)::INT + (prev_obesity IS NOT NULL)::INT + (prev_bphigh IS NOT NULL)::INT + (prev_chd IS NOT NULL)::INT + (prev_stroke IS NOT NULL)::INT + (prev_copd IS NOT NULL)::INT + (prev_casthma IS NOT NULL)::INT + (prev_depression IS NOT NULL)::INT, 0) * 100, 0) / 100 AS burden_index
FROM wide
