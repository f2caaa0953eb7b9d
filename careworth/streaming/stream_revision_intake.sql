SELECT
    received_at::DATE AS received_day,
    outcome,
    count(*) AS revisions,
    count(*) FILTER (received_at > published_at + INTERVAL 7 DAY) AS late_revisions
FROM checked_measure_revisions
GROUP BY ALL
