WITH scaled AS (
    SELECT
        facility_id, hospital_type, experience_star, mspb, exp_n,
        focus_flag AS national_flag,
        (max(readmission_rate) OVER peers - readmission_rate)
            / nullif(max(readmission_rate) OVER peers - min(readmission_rate) OVER peers, 0)
            * 100 AS read_n,
        (max(hai_sir_avg) OVER peers - hai_sir_avg)
            / nullif(max(hai_sir_avg) OVER peers - min(hai_sir_avg) OVER peers, 0) * 100 AS hai_n
    FROM value_master
    WINDOW peers AS (PARTITION BY hospital_type)
)
SELECT
    facility_id,
    hospital_type,
    read_n,
    hai_n,
    list_avg([exp_n, read_n, hai_n]) AS quality,
    CASE WHEN mspb > 0 THEN quality / mspb END AS value_score,
    quantile_cont(value_score, 0.2) OVER (PARTITION BY hospital_type) AS type_cutoff,
    CASE
        WHEN experience_star <= 2 AND mspb > 1.10 THEN 'High spend / low experience'
        WHEN value_score <= type_cutoff + 1e-9 THEN 'Low value (bottom 20%)'
        ELSE 'Ok / review later'
    END AS focus_flag,
    national_flag
FROM scaled
