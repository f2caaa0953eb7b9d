WITH scenarios AS (
    SELECT
        *,
        (SELECT quantile_cont(value_score, [0.1, 0.2, 0.3]) FROM value_master)[bottom_percent // 10]
            AS value_cutoff
    FROM range(1, 4) AS stars (star_limit),
        range(105, 120, 5) AS spends (spend_percent),
        range(10, 40, 10) AS bottoms (bottom_percent)
), judged AS (
    SELECT
        scenarios.*,
        (experience_star <= star_limit AND mspb > spend_percent / 100 + 1e-9) IS TRUE AS high,
        high OR (value_score <= value_cutoff + 1e-9) IS TRUE AS listed,
        (experience_star <= 2 AND mspb > 1.1 + 1e-9 OR value_score <= cutoff + 1e-9) IS TRUE
            AS was_listed
    FROM scenarios
    LEFT JOIN scored_hospitals ON true
)
SELECT
    star_limit,
    spend_percent,
    bottom_percent,
    value_cutoff,
    count(*) FILTER (high) AS high_spend,
    count(*) FILTER (listed AND NOT high) AS low_value,
    count(*) FILTER (listed) AS flagged,
    count(*) FILTER (listed AND NOT was_listed) AS added,
    count(*) FILTER (was_listed AND NOT listed) AS removed
FROM judged
GROUP BY ALL
