SELECT
    overall_rating,
    focus_flag,
    count(*) AS hospitals,
    count(value_score) AS scored,
    count(*) / sum(count(*)) OVER (PARTITION BY overall_rating) AS rating_share,
    avg(quality) AS avg_quality,
    avg(value_score) AS avg_value
FROM value_master
GROUP BY overall_rating, focus_flag
