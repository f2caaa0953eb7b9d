WITH dates AS (
    SELECT
        spelling,
        CASE
            WHEN regexp_full_match(spelling, '\d\d/\d\d/\d{4}')
                THEN try_strptime(spelling, '%m/%d/%Y')
            WHEN regexp_full_match(spelling, '\d\d-\d\d-\d{4}')
                THEN try_strptime(spelling, '%m-%d-%Y')
            WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\d')
                THEN try_strptime(spelling, '%Y-%m-%d')
        END::DATE AS parsed
    FROM (SELECT DISTINCT unnest([start_date, end_date]) AS spelling FROM scoring_rows)
    WHERE NOT contains(spelling, '0000')
)
SELECT
    dataset,
    starts.parsed AS period_start,
    ends.parsed AS period_end,
    count(*) AS row_count,
    count(DISTINCT facility_id) AS facilities,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_share
FROM scoring_rows
LEFT JOIN dates AS starts ON starts.spelling = start_date
LEFT JOIN dates AS ends ON ends.spelling = end_date
GROUP BY dataset, period_start, period_end
