-- Each measure revision once, with its cells read and the outcome of its validation.
SELECT
    *,
    CASE
        WHEN coalesce(dataset, '') NOT IN ('spending', 'survey', 'readmission', 'infection')
            THEN 'unknown_dataset'
        WHEN facility_id IS NULL THEN 'no_id'
        WHEN measure_id IS NULL THEN 'no_measure'
        WHEN published_at IS NULL THEN 'no_time'
        ELSE 'accepted'
    END AS outcome
FROM (
    SELECT DISTINCT
        revision_id,
        received_at,
        published_at,
        dataset,
        clean_id(facility_id) AS facility_id,
        cleaned(measure_id) AS measure_id,
        to_number(score) AS score,
        if(dataset = 'survey', to_number(completed_surveys), NULL) AS completed_surveys,
        if(dataset = 'readmission', cleaned(compared_to_national), NULL) AS compared_to_national
    FROM measure_revisions
)
