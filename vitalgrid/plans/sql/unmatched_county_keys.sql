SELECT coalesce(p.k, a.k) AS county_key,
       CASE WHEN p.k IS NOT NULL AND a.k IS NOT NULL THEN 'both'
            WHEN p.k IS NOT NULL THEN 'measures_only' ELSE 'demographics_only' END AS side
FROM (SELECT DISTINCT locationid AS k FROM raw_measures WHERE locationid IS NOT NULL) p
FULL OUTER JOIN (SELECT DISTINCT fips AS k FROM raw_demographics WHERE fips IS NOT NULL) a ON p.k = a.k
ORDER BY county_key
