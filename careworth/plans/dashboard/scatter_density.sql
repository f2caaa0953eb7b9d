SELECT
    floor(mspb::DECIMAL(30, 3) * 50)::BIGINT AS mspb_bin,
    floor(quality / 2)::BIGINT AS quality_bin,
    count(*) AS hospitals,
    count(*) FILTER (focus_flag <> 'Ok / review later') AS flagged,
    avg(value_score) AS avg_value
FROM dashboard_records
WHERE value_score IS NOT NULL
GROUP BY ALL
