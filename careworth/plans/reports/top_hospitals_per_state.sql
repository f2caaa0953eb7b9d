SELECT
    state,
    side,
    row_number() OVER (
        PARTITION BY state, side ORDER BY round(value_score, 6) * if(side = 'best', -1, 1), row_no
    ) AS sort_position,
    facility_id, facility_name, quality, mspb, value_score, focus_flag
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM scored_hospitals)
WHERE value_score IS NOT NULL AND state IS NOT NULL
QUALIFY sort_position <= 10
