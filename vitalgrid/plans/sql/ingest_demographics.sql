SELECT fips, NAME, state, county, total_population, median_age, median_household_income, pct_uninsured, pct_65_plus,
       pct_below_poverty, pct_white, pct_black, pct_asian, pct_hispanic, pop_white_alone, pop_black_alone,
       pop_asian_alone, pop_hispanic_latino, male_65_66, male_67_69, male_70_74, male_75_79, male_80_84, male_85_plus,
       female_65_66, female_67_69, female_70_74, female_75_79, female_80_84, female_85_plus, poverty_universe,
       pop_below_poverty, pop_65_plus
FROM raw_demographics_shares
