SELECT count(*) AS total_rows, count(DISTINCT locationid) AS unique_counties, count(DISTINCT measureid) AS unique_measures,
       array_to_string(list_sort(list_distinct(list(measureid))), ',') AS measure_ids,
       array_to_string(list_sort(list_distinct(list(year))), ',') AS years,
       count(*) FILTER (WHERE data_value IS NULL) AS null_data_value
FROM raw_measures
