SELECT * FROM stg_demographics
