, per AS (
    SELECT county_fips, max(state_abbr) AS state_abbr,
           max(prevalence_pct) FILTER (WHERE measure_id = 'DIABETES') AS d,
           max(prevalence_pct) FILTER (WHERE measure_id = 'OBESITY') AS o,
           max(prevalence_pct) FILTER (WHERE measure_id = 'BPHIGH') AS b,
           max(prevalence_pct) FILTER (WHERE measure_id = 'CHD') AS c,
           max(prevalence_pct) FILTER (WHERE measure_id = 'STROKE') AS s,
           max(prevalence_pct) FILTER (WHERE measure_id = 'COPD') AS p,
           max(prevalence_pct) FILTER (WHERE measure_id = 'CASTHMA') AS a,
           max(prevalence_pct) FILTER (WHERE measure_id = 'DEPRESSION') AS e
    FROM fact_acs
    WHERE measure_id IN ('DIABETES', 'OBESITY', 'BPHIGH', 'CHD', 'STROKE', 'COPD', 'CASTHMA', 'DEPRESSION')
    GROUP BY county_fips
), scored AS (
    SELECT *,
        CAST((coalesce(d, 0) + coalesce(o, 0) + coalesce(b, 0) + coalesce(c, 0) + coalesce(s, 0) + coalesce(p, 0)
              + coalesce(a, 0) + coalesce(e, 0)) * 100 AS BIGINT) AS total_h,
        (d IS NOT NULL)::INT + (o IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT
            + (s IS NOT NULL)::INT + (p IS NOT NULL)::INT + (a IS NOT NULL)::INT + (e IS NOT NULL)::INT AS present
    FROM per
), indexed AS (
    SELECT state_abbr, CAST((CASE WHEN total_h >= 0 THEN (2 * total_h + present) // (2 * present)
                    ELSE -((-2 * total_h + present) // (2 * present)) END) / 100.0 AS DECIMAL(12, 2)) AS bi
    FROM scored WHERE present > 0 AND state_abbr <> 'US'
)
SELECT state_abbr, count(*) AS county_count, CASE WHEN count(bi) > 0 THEN (CASE WHEN sum(CAST(bi * 100 AS BIGINT)) >= 0 THEN (2 * sum(CAST(bi * 100 AS BIGINT)) + count(bi)) // (2 * count(bi)) ELSE -((-2 * sum(CAST(bi * 100 AS BIGINT)) + count(bi)) // (2 * count(bi))) END) / 100.0 END AS avg_burden_index,
       CAST(max(bi) AS DOUBLE) AS max_burden_index, CAST(min(bi) AS DOUBLE) AS min_burden_index,
       rank() OVER (ORDER BY sum(CAST(bi * 100 AS BIGINT)) / count(bi) DESC NULLS FIRST) AS state_rank
FROM indexed
GROUP BY state_abbr
