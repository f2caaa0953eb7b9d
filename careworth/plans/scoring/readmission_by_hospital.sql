SELECT
    facility_id,
    avg(score) AS readmission_rate,
    any_value(compared_to_national ORDER BY row_no) AS readmission_vs_national
FROM scoring_rows
WHERE dataset = 'readmission' AND facility_id IS NOT NULL
GROUP BY facility_id
