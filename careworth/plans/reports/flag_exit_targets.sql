WITH gaps AS (
    SELECT facility_id, component, points - avg(points) OVER (PARTITION BY component) AS gap
    FROM value_master
    UNPIVOT (points FOR component IN (exp_n, read_n, hai_n))
)
SELECT
    facility_id,
    focus_flag,
    component AS weakest_component,
    gap AS component_gap,
    mspb,
    CASE WHEN quality > 0 THEN nullif(greatest(0, least(
        if(starts_with(focus_flag, 'High'), 1.1, NULL),
        (ceil((quality / nullif(cutoff, 0) - 1e-9) * 1000) - 1) / 1000
    )), 0) END AS target_mspb,
    experience_star,
    CASE WHEN starts_with(focus_flag, 'High') THEN 3::DOUBLE END AS target_star,
    quality,
    CASE WHEN value_score <= cutoff THEN (floor((cutoff * mspb + 1e-9) * 1000) + 1) / 1000 END
        AS target_quality
FROM scored_hospitals
JOIN gaps USING (facility_id)
WHERE focus_flag <> 'Ok / review later'
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY gap, component) = 1
