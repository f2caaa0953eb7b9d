SELECT
    min(readmission_rate) AS min_readmission,
    max(readmission_rate) AS max_readmission,
    min(hai_sir_avg) AS min_hai_sir,
    max(hai_sir_avg) AS max_hai_sir,
    count(value_score) AS scored,
    max(cutoff) AS value_cutoff,
    count(*) FILTER (value_score <= cutoff) AS at_or_below_cutoff
FROM scored_hospitals
