SELECT *, top_share + mid_share + low_share AS total
FROM (
    SELECT
        clean_id(facility_id) AS facility_id,
        measure_id[3:-9] AS topic,
        first(share ORDER BY row_no) FILTER (ends_with(measure_id, '_TOP_PCT')) AS top_share,
        first(share ORDER BY row_no) FILTER (ends_with(measure_id, '_MID_PCT')) AS mid_share,
        first(share ORDER BY row_no) FILTER (ends_with(measure_id, '_LOW_PCT')) AS low_share
    FROM (SELECT *, to_number(answer_percent) AS share FROM survey_measures)
    WHERE starts_with(measure_id, 'H_')
    GROUP BY 1, 2
)
WHERE facility_id IS NOT NULL AND topic <> '' AND total NOT BETWEEN 99 AND 101
