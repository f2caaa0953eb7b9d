WITH periods AS (
    SELECT
        dataset,
        concat(any_value(start_date ORDER BY row_no), ' to ', any_value(end_date ORDER BY row_no))
            AS period
    FROM scoring_rows
    GROUP BY dataset
)
SELECT
    coalesce((SELECT period FROM periods WHERE dataset = 'spending'), ' to ') AS mspb_period,
    coalesce((SELECT period FROM periods WHERE dataset = 'survey'), ' to ') AS hcahps_period,
    coalesce((SELECT period FROM periods WHERE dataset = 'readmission'), ' to ') AS readm_period,
    coalesce((SELECT period FROM periods WHERE dataset = 'infection'), ' to ') AS hai_period,
    count(*) AS hospital_count,
    count(value_score) AS value_count,
    count(*) FILTER (focus_flag <> 'Ok / review later') AS focus_count
FROM value_master
