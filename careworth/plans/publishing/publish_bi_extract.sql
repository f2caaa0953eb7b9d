SELECT
    facility_id, facility_name, state, region, ownership, hospital_type, experience_star,
    readmission_rate, hai_sir_avg, mspb, quality, value_score, focus_flag, city, zip_code
FROM value_master
