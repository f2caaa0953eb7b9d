SELECT * EXCLUDE (row_no, cutoff) FROM scored_hospitals
