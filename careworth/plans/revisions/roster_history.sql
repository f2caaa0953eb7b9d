WITH timeline AS (
    SELECT
        *,
        if(change_type = 'delete', NULL, [facility_name, state, hospital_type, ownership])
            AS tracked
    FROM (FROM clean_roster UNION ALL BY NAME FROM valid_roster_revisions)
    QUALIFY row_number() OVER (PARTITION BY facility_id, published_at ORDER BY revision_id DESC) = 1
), changes AS (
    FROM timeline
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY facility_id ORDER BY published_at NULLS FIRST
    )
)
SELECT
    facility_id,
    count(tracked) OVER in_time AS version_no,
    facility_name, state, hospital_type, ownership,
    published_at AS valid_from,
    lead(published_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY facility_id ORDER BY published_at NULLS FIRST)
QUALIFY tracked IS NOT NULL
