SELECT
    dataset,
    measure_id,
    count(*) AS row_count,
    count(DISTINCT facility_id) AS facilities,
    count(score) AS numeric_rows,
    min(score) AS min_value,
    max(score) AS max_value,
    avg(score) AS mean_value
FROM measure_rows
WHERE measure_id IS NOT NULL
GROUP BY dataset, measure_id
