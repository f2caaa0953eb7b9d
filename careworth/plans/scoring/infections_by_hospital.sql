SELECT facility_id, avg(ratio ORDER BY measure_id) AS hai_sir_avg, count(*) AS hai_sir_count
FROM (
    SELECT facility_id, measure_id, avg(score) AS ratio
    FROM scoring_rows
    WHERE dataset = 'infection' AND facility_id IS NOT NULL AND score IS NOT NULL
    GROUP BY facility_id, measure_id
)
GROUP BY facility_id
