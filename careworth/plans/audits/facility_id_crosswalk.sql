SELECT
    dataset,
    cell AS raw_id,
    clean_id(cell) AS clean_id,
    row_count,
    (clean_id(cell) IN (SELECT facility_id FROM clean_roster)) IS TRUE AS on_roster
FROM (
    SELECT dataset, cell, count(*) AS row_count
    FROM raw_cells
    WHERE column_name = 'facility_id' AND cell IS NOT NULL
    GROUP BY dataset, cell
)
