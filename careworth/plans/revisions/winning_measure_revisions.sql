-- The revision that holds for each revised key.
FROM checked_measure_revisions
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY dataset, facility_id, measure_id ORDER BY published_at DESC, revision_id DESC
) = 1
