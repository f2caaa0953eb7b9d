SELECT
    facility_id,
    state,
    hospital_type,
    value_score,
    rank() OVER (ORDER BY score DESC) AS national_rank,
    CASE WHEN state IS NOT NULL THEN rank() OVER (PARTITION BY state ORDER BY score DESC) END
        AS state_rank,
    CASE WHEN hospital_type IS NOT NULL
        THEN rank() OVER (PARTITION BY hospital_type ORDER BY score DESC) END AS type_rank,
    100 * cume_dist() OVER (ORDER BY score) AS national_percentile,
    CASE WHEN state IS NOT NULL
        THEN value_score / nullif(avg(value_score) OVER (PARTITION BY state), 0) END AS state_index
FROM (SELECT *, round(value_score, 6) AS score FROM value_master WHERE value_score IS NOT NULL)
