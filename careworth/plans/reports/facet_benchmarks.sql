SELECT
    states.choice AS state,
    ownerships.choice AS ownership,
    kinds.choice AS hospital_type,
    count(*) AS hospitals,
    count(value_score) AS scored,
    count(*) FILTER (focus_flag <> 'Ok / review later') AS flagged,
    avg(experience_star) FILTER (value_score IS NOT NULL) AS avg_experience,
    avg(mspb) FILTER (value_score IS NOT NULL) AS avg_mspb,
    avg(value_score) AS avg_value
FROM value_master,
    LATERAL (SELECT state AS choice UNION SELECT NULL) AS states,
    LATERAL (SELECT ownership AS choice UNION SELECT NULL) AS ownerships,
    LATERAL (SELECT hospital_type AS choice UNION SELECT NULL) AS kinds
GROUP BY ALL
