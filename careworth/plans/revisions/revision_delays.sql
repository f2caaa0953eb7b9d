SELECT
    dataset,
    date_trunc('quarter', published_at)::DATE AS published_quarter,
    count(*) AS revisions,
    quantile_cont(waited, 0.5) AS median_hours,
    quantile_cont(waited, 0.9) AS p90_hours,
    quantile_cont(waited, 0.99) AS p99_hours,
    max(waited) AS max_hours
FROM (
    SELECT *, trunc(epoch(received_at - published_at) / 3600) AS waited
    FROM checked_measure_revisions
    WHERE outcome = 'accepted'
)
GROUP BY ALL
