SELECT county_fips, max(state_abbr) AS state_abbr, count(DISTINCT measure_id) AS measures_with_row,
       count(DISTINCT measure_id) FILTER (WHERE prevalence_pct IS NOT NULL) AS measures_with_value,
       array_to_string(list_sort(list_filter(
           ['ACCESS2', 'ARTHRITIS', 'BINGE', 'BPHIGH', 'BPMED', 'CANCER', 'CASTHMA', 'CHD', 'CHECKUP', 'CHOLSCREEN',
            'COGNITION', 'COLON_SCREEN', 'COPD', 'CSMOKING', 'DENTAL', 'DEPRESSION', 'DIABETES', 'DISABILITY',
            'EMOTIONSPT', 'FOODINSECU', 'FOODSTAMP', 'GHLTH', 'HEARING', 'HIGHCHOL', 'HOUSINSECU', 'INDEPLIVE',
            'LACKTRPT', 'LONELINESS', 'LPA', 'MAMMOUSE', 'MHLTH', 'MOBILITY', 'OBESITY', 'PHLTH', 'SELFCARE',
            'SHUTUTILITY', 'SLEEP', 'STROKE', 'TEETHLOST', 'VISION'],
           lambda x: NOT list_contains(coalesce(list(measure_id) FILTER (WHERE prevalence_pct IS NOT NULL), []), x))), ',') AS missing_measures
FROM stg_measures
GROUP BY county_fips
