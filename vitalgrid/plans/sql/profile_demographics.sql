SELECT count(*) AS total_rows, count(DISTINCT fips) AS unique_fips,
       count(*) FILTER (WHERE median_household_income IS NULL) AS null_median_income,
       count(*) FILTER (WHERE pct_uninsured IS NULL) AS null_pct_uninsured,
       quantile_cont(median_household_income, 0.5) AS median_income,
       avg(pct_uninsured) AS mean_pct_uninsured
FROM raw_demographics_shares
