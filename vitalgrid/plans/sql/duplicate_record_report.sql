SELECT locationid, measureid, year, count(*) AS row_count, count(*) - 1 AS extra_rows,
       count(DISTINCT data_value) AS distinct_values, count(DISTINCT data_value) > 1 AS conflicting,
       max(updated_at) AS latest_update
FROM raw_measures
GROUP BY locationid, measureid, year
HAVING count(*) > 1
ORDER BY locationid, measureid, year
