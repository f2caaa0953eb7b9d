SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS sort_position
FROM (
    SELECT 'state' AS facet, state AS facet_value FROM value_master
    UNION SELECT 'ownership', ownership FROM value_master
    UNION SELECT 'hospital_type', hospital_type FROM value_master
)
WHERE facet_value IS NOT NULL
