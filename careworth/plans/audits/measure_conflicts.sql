SELECT
    dataset,
    facility_id,
    measure_id,
    count(*) AS row_count,
    count(score) AS numeric_rows,
    count(DISTINCT score) AS distinct_values,
    min(score) AS min_value,
    max(score) AS max_value,
    if(dataset = 'survey', first(score ORDER BY row_no), avg(score)) AS used_value
FROM scoring_rows
WHERE facility_id IS NOT NULL
GROUP BY dataset, facility_id, measure_id
HAVING count(*) > 1
