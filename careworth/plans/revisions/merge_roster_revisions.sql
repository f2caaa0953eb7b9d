WITH winners AS (
    FROM valid_roster_revisions
    QUALIFY row_number() OVER (
        PARTITION BY facility_id ORDER BY published_at DESC, revision_id DESC
    ) = 1
)
SELECT * EXCLUDE (row_no), 'kept' AS outcome, NULL::BIGINT AS revision_id
FROM clean_roster
ANTI JOIN winners USING (facility_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (published_at, change_type),
    if(facility_id IN (SELECT facility_id FROM clean_roster), 'updated', 'inserted') AS outcome
FROM winners
WHERE change_type = 'upsert'
