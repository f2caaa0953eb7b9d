SELECT
    state,
    count(*) AS scored,
    quantile_cont(value_score, 0.1) AS p10,
    quantile_cont(value_score, 0.2) AS p20,
    quantile_cont(value_score, 0.5) AS p50,
    quantile_cont(value_score, 0.8) AS p80,
    quantile_cont(value_score, 0.9) AS p90,
    count(*) FILTER (value_score <= cutoff) / count(*) AS national_bottom_share
FROM scored_hospitals
WHERE value_score IS NOT NULL AND state IS NOT NULL
GROUP BY state
