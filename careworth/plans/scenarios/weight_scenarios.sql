WITH weighted AS (
    SELECT
        scenario, facility_id, experience_star, mspb,
        list_sum([exp_n * a, read_n * b, hai_n * c]) / nullif(
            if(exp_n IS NULL, 0, a) + if(read_n IS NULL, 0, b) + if(hai_n IS NULL, 0, c), 0
        ) AS quality
    FROM value_master, (VALUES
        ('equal', 1, 1, 1),
        ('experience_double', 2, 1, 1),
        ('readmission_double', 1, 2, 1),
        ('infection_double', 1, 1, 2),
        ('no_experience', 0, 1, 1),
        ('no_readmission', 1, 0, 1),
        ('no_infection', 1, 1, 0)
    ) AS weights (scenario, a, b, c)
), flagged AS (
    SELECT
        scenario,
        facility_id,
        quality,
        CASE WHEN mspb > 0 THEN quality / mspb END AS value_score,
        CASE
            WHEN experience_star <= 2 AND mspb > 1.10 THEN 'High spend / low experience'
            WHEN value_score <= quantile_cont(value_score, 0.2) OVER (PARTITION BY scenario) + 1e-9
                THEN 'Low value (bottom 20%)'
            ELSE 'Ok / review later'
        END AS focus_flag
    FROM weighted
)
SELECT flagged.*, flagged.focus_flag <> baseline.focus_flag AS flag_changed
FROM flagged
JOIN (FROM flagged WHERE scenario = 'equal') AS baseline USING (facility_id)
