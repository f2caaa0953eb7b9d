SELECT
    *,
    (
        SELECT CASE WHEN count(*) = 1 THEN min(listed.facility_id) END
        FROM clean_roster AS listed
        WHERE ltrim(listed.facility_id, '0') = ltrim(orphans.facility_id, '0')
    ) AS likely_facility_id
FROM (
    SELECT dataset, facility_id, count(*) AS row_count, count(score) AS numeric_rows
    FROM scoring_rows
    ANTI JOIN clean_roster USING (facility_id)
    WHERE facility_id IS NOT NULL
    GROUP BY dataset, facility_id
) AS orphans
