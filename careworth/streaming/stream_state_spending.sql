SELECT
    date_trunc('week', published_at)::DATE AS week_start,
    state,
    count(*) AS revisions,
    avg(score) AS avg_mspb,
    max(score) AS max_mspb,
    count(*) FILTER (score > 1.10) AS above_limit
FROM checked_measure_revisions
JOIN clean_roster USING (facility_id)
WHERE outcome = 'accepted'
    AND dataset = 'spending'
    AND measure_id = 'MSPB-1'
    AND score IS NOT NULL
    AND state IS NOT NULL
GROUP BY ALL
