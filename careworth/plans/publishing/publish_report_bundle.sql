SELECT 'hospital_value' AS table_name, facility_id AS row_key, sort_position, value_score
FROM publish_master_csv
UNION ALL
SELECT 'state_benchmarks', state, sort_position, avg_value FROM state_benchmarks
UNION ALL
SELECT 'focus_list', facility_id, sort_position, value_score FROM focus_list
