SELECT
    selection_id,
    count(kept.facility_id) AS hospitals,
    count(value_score) AS scored,
    count(*) FILTER (focus_flag <> 'Ok / review later') AS flagged,
    avg(experience_star) FILTER (value_score IS NOT NULL) AS avg_experience,
    avg(mspb) FILTER (value_score IS NOT NULL) AS avg_mspb,
    avg(value_score) AS avg_value
FROM report_selections AS pick
LEFT JOIN value_master AS kept
    ON (coalesce(pick.facility_id, '') = '' OR pick.facility_id = kept.facility_id)
    AND (coalesce(pick.state, '') = '' OR pick.state = kept.state)
GROUP BY selection_id
