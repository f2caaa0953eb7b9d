SELECT facility_id, avg(score) AS mspb
FROM scoring_rows
WHERE dataset = 'spending' AND facility_id IS NOT NULL
GROUP BY facility_id
