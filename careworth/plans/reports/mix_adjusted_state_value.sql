SELECT
    state,
    count(*) AS scored,
    avg(value_score) AS avg_value,
    avg(type_value) AS expected_value,
    avg_value / nullif(expected_value, 0) AS value_index
FROM (
    SELECT *, avg(value_score) OVER (PARTITION BY hospital_type) AS type_value
    FROM value_master
    WHERE value_score IS NOT NULL
)
WHERE state IS NOT NULL
GROUP BY state
