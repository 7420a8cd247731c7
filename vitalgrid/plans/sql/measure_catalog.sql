, measure_name_mode AS (
    SELECT measureid, measure AS measure_name FROM (
        SELECT measureid, measure, row_number() OVER (PARTITION BY measureid ORDER BY count(*) DESC, measure) AS rn
        FROM raw_measures WHERE measureid IS NOT NULL AND measure IS NOT NULL GROUP BY measureid, measure
    ) WHERE rn = 1
),
measure_short_mode AS (
    SELECT measureid, short_question_text AS measure_short FROM (
        SELECT measureid, short_question_text, row_number() OVER (PARTITION BY measureid ORDER BY count(*) DESC, short_question_text) AS rn
        FROM raw_measures WHERE measureid IS NOT NULL AND short_question_text IS NOT NULL GROUP BY measureid, short_question_text
    ) WHERE rn = 1
),
measure_category_mode AS (
    SELECT measureid, category AS measure_category FROM (
        SELECT measureid, category, row_number() OVER (PARTITION BY measureid ORDER BY count(*) DESC, category) AS rn
        FROM raw_measures WHERE measureid IS NOT NULL AND category IS NOT NULL GROUP BY measureid, category
    ) WHERE rn = 1
),
category_id_mode AS (
    SELECT measureid, categoryid AS category_id FROM (
        SELECT measureid, categoryid, row_number() OVER (PARTITION BY measureid ORDER BY count(*) DESC, categoryid) AS rn
        FROM raw_measures WHERE measureid IS NOT NULL AND categoryid IS NOT NULL GROUP BY measureid, categoryid
    ) WHERE rn = 1
),
per AS (
    SELECT measureid, count(*) AS rows,
           greatest(count(DISTINCT measure), count(DISTINCT short_question_text), count(DISTINCT category),
                    count(DISTINCT categoryid)) AS variants,
           array_to_string(list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))), ',') AS years
    FROM raw_measures WHERE measureid IS NOT NULL GROUP BY measureid
)
SELECT per.measureid AS measure_id, measure_name, measure_short, measure_category, category_id, variants, rows, years,
       per.measureid IN ('ACCESS2', 'ARTHRITIS', 'BINGE', 'BPHIGH', 'BPMED', 'CANCER', 'CASTHMA', 'CHD', 'CHECKUP', 'CHOLSCREEN', 'COGNITION', 'COLON_SCREEN', 'COPD', 'CSMOKING', 'DENTAL', 'DEPRESSION', 'DIABETES', 'DISABILITY', 'EMOTIONSPT', 'FOODINSECU', 'FOODSTAMP', 'GHLTH', 'HEARING', 'HIGHCHOL', 'HOUSINSECU', 'INDEPLIVE', 'LACKTRPT', 'LONELINESS', 'LPA', 'MAMMOUSE', 'MHLTH', 'MOBILITY', 'OBESITY', 'PHLTH', 'SELFCARE', 'SHUTUTILITY', 'SLEEP', 'STROKE', 'TEETHLOST', 'VISION') AS in_accepted_list
FROM per
LEFT JOIN measure_name_mode USING (measureid)
LEFT JOIN measure_short_mode USING (measureid)
LEFT JOIN measure_category_mode USING (measureid)
LEFT JOIN category_id_mode USING (measureid)
