WITH final_figures AS (
    SELECT
        facility_id,
        avg(score) FILTER (dataset = 'spending' AND trimmed(measure_id) = 'MSPB-1') AS mspb,
        coalesce(
            first(score ORDER BY origin_id)
                FILTER (dataset = 'survey' AND measure_id = 'H_HSP_RATING_STAR_RATING'),
            first(score ORDER BY origin_id)
                FILTER (dataset = 'survey' AND measure_id = 'H_RECMND_STAR_RATING')
        ) AS experience_star
    FROM merge_measure_revisions
    GROUP BY facility_id
), judged AS (
    SELECT *, (experience_star <= 2 AND mspb > 1.10) IS TRUE AS at_end
    FROM (SELECT facility_id, starts_with(focus_flag, 'High') AS at_start FROM value_master)
    LEFT JOIN final_figures USING (facility_id)
)
SELECT
    facility_id,
    CASE WHEN NOT at_start THEN 'entered' WHEN at_end THEN 'stayed' ELSE 'left' END AS standing,
    mspb,
    experience_star
FROM judged
WHERE at_start OR at_end
