SELECT
    view_id,
    place AS sort_position,
    facility_name, state, ownership, hospital_type,
    experience_star, mspb, quality, value_score, focus_flag
FROM (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY sort_position) AS place
    FROM view_records
)
WHERE place <= 400
