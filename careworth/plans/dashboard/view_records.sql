-- The records that each saved view shows.
SELECT view_id, shown.*
FROM dashboard_records AS shown
JOIN dashboard_views AS saved
    ON (coalesce(saved.state, '') = '' OR saved.state = shown.state)
    AND (coalesce(saved.ownership, '') = '' OR saved.ownership = shown.ownership)
    AND (coalesce(saved.hospital_type, '') = '' OR saved.hospital_type = shown.hospital_type)
    AND contains(lower(coalesce(facility_name, '')), lower(coalesce(trimmed(search_text), '')))
