SELECT view_id, sort_position AS record_position, mspb, quality, facility_name
FROM view_records
WHERE value_score IS NOT NULL
