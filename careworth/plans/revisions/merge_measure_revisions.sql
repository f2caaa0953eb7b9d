SELECT
    dataset, 'file' AS origin, row_no AS origin_id, facility_id, raw_measure_id AS measure_id,
    score, completed_surveys, compared_to_national
FROM (FROM measure_rows WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL)
ANTI JOIN winning_measure_revisions USING (dataset, facility_id, measure_id)
UNION ALL
SELECT
    dataset, 'revision', revision_id, facility_id, measure_id,
    score, completed_surveys, compared_to_national
FROM winning_measure_revisions
