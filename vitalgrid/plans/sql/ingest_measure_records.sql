SELECT * FROM raw_measures
