WITH picks AS (SELECT facility_id FROM report_selections WHERE facility_id <> '')
SELECT facility_id, facility_name, state, experience_star, mspb, quality, value_score, focus_flag
FROM value_master
WHERE facility_id IN (FROM picks) OR NOT EXISTS (FROM picks)
