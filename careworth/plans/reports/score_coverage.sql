SELECT
    state,
    hospital_type,
    count(*) AS hospitals,
    count(*) FILTER (mspb IS NULL) AS no_spending,
    count(*) FILTER (mspb <= 0) AS bad_spending,
    count(*) FILTER (mspb > 0 AND quality IS NULL) AS no_quality,
    count(value_score) AS scored,
    count(value_score) FILTER (quality_components = 3) AS fully_scored,
    count(value_score) FILTER (quality_components = 1) AS thinly_scored,
    count(value_score) / count(*) AS scored_share
FROM value_master
GROUP BY state, hospital_type
