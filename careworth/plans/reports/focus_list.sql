SELECT
    row_number() OVER (ORDER BY focus_flag, round(value_score, 9) NULLS LAST, row_no)
        AS sort_position,
    facility_id, facility_name, state, region, ownership, hospital_type, experience_star,
    readmission_rate, hai_sir_avg, mspb, quality, value_score, focus_flag
FROM scored_hospitals
WHERE focus_flag <> 'Ok / review later'
