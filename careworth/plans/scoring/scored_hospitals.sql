-- The master table with roster order and the cutoff.
WITH scaled AS (
    SELECT
        *,
        hospital_type AS size_proxy,
        experience_star / 5 * 100 AS exp_n,
        (max(readmission_rate) OVER () - readmission_rate)
            / nullif(max(readmission_rate) OVER () - min(readmission_rate) OVER (), 0)
            * 100 AS read_n,
        (max(hai_sir_avg) OVER () - hai_sir_avg)
            / nullif(max(hai_sir_avg) OVER () - min(hai_sir_avg) OVER (), 0) * 100 AS hai_n
    FROM clean_roster
    LEFT JOIN spending_by_hospital USING (facility_id)
    LEFT JOIN experience_by_hospital USING (facility_id)
    LEFT JOIN readmission_by_hospital USING (facility_id)
    LEFT JOIN infections_by_hospital USING (facility_id)
    JOIN (SELECT facility_id, region FROM hospital_regions) USING (facility_id)
), valued AS (
    SELECT
        *,
        list_avg([exp_n, read_n, hai_n]) AS quality,
        list_count([exp_n, read_n, hai_n]) AS quality_components,
        CASE WHEN mspb > 0 THEN quality / mspb END AS value_score
    FROM scaled
)
SELECT
    *,
    CASE
        WHEN experience_star <= 2 AND mspb > 1.10 THEN 'High spend / low experience'
        WHEN value_score <= cutoff THEN 'Low value (bottom 20%)'
        ELSE 'Ok / review later'
    END AS focus_flag
FROM (SELECT *, (SELECT quantile_cont(value_score, 0.2) FROM valued) AS cutoff FROM valued)
