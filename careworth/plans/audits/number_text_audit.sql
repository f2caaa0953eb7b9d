SELECT
    table_name,
    column_name,
    cell AS raw_text,
    CASE
        WHEN cleaned(cell) IS NULL THEN 'missing'
        WHEN to_number(cell) IS NULL THEN 'junk'
        ELSE 'number'
    END AS status,
    to_number(cell) AS parsed_value,
    count(*) AS row_count
FROM raw_cells
WHERE column_name IN ('overall_rating', 'star_rating', 'completed_surveys', 'score')
    AND cell IS NOT NULL
GROUP BY table_name, column_name, cell
