SELECT * FROM dim_county_demographics
