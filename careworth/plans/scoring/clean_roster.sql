SELECT *
FROM roster_rows
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY row_no) = 1
