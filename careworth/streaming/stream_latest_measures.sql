SELECT dataset, facility_id, measure_id, revision_id, published_at, score
FROM winning_measure_revisions
