SELECT row_number() OVER (ORDER BY row_no) AS sort_position, * EXCLUDE (row_no, cutoff)
FROM scored_hospitals
