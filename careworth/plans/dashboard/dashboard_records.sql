SELECT
    sort_position,
    facility_name,
    state,
    ownership,
    hospital_type,
    round_even(experience_star * 1000, 0) / 1000 AS experience_star,
    round_even(readmission_rate * 1000, 0) / 1000 AS readmission_rate,
    round_even(hai_sir_avg * 1000, 0) / 1000 AS hai_sir_avg,
    round_even(mspb * 1000, 0) / 1000 AS mspb,
    round_even(quality * 1000, 0) / 1000 AS quality,
    round_even(value_score * 1000, 0) / 1000 AS value_score,
    focus_flag
FROM publish_master_csv
