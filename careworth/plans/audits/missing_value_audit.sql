SELECT
    table_name,
    column_name,
    count(row_no) AS row_count,
    count(row_no) - count(unblanked(cell)) AS blank_cells,
    count(unblanked(cell)) - count(cleaned(cell)) AS label_cells,
    count(cleaned(cell)) AS usable_cells,
    count(*) FILTER (cleaned(cell) <> cell) AS padded_cells
FROM raw_cells
GROUP BY table_name, column_name
