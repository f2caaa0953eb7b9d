SELECT
    state,
    measure_id,
    count(*) AS hospitals,
    avg(score) AS avg_star,
    coalesce(sum(completed_surveys) FILTER (completed_surveys > 0), 0) AS surveys,
    sum(score * completed_surveys) FILTER (completed_surveys > 0) / surveys AS weighted_star
FROM (
    FROM measure_rows
    WHERE dataset = 'survey'
        AND starts_with(raw_measure_id, 'H_')
        AND ends_with(raw_measure_id, '_STAR_RATING')
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id ORDER BY row_no) = 1
)
JOIN clean_roster USING (facility_id)
WHERE state IS NOT NULL AND score IS NOT NULL
GROUP BY state, measure_id
