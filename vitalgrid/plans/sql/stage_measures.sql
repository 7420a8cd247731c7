SELECT * FROM stg_measures
