SELECT
    view_id,
    row_number() OVER (PARTITION BY view_id ORDER BY avg_value DESC, first_shown) AS sort_position,
    state,
    scored,
    avg_value
FROM (
    SELECT
        view_id,
        state,
        count(*) AS scored,
        avg(round(value_score * 1000)) / 1000 AS avg_value,
        min(sort_position) AS first_shown
    FROM view_records
    WHERE value_score IS NOT NULL AND state IS NOT NULL
    GROUP BY view_id, state
)
QUALIFY sort_position <= 15
