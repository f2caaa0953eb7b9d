WITH figures AS (
    SELECT
        facility_id,
        region,
        unnest(range(6)) AS place,
        unnest(['mspb', 'experience_star', 'readmission_rate', 'hai_sir_avg', 'quality',
            'overall_rating']) AS metric,
        unnest([mspb, experience_star, readmission_rate, hai_sir_avg, quality, overall_rating])
            AS figure
    FROM value_master
)
SELECT
    scope,
    metric_a,
    metric_b,
    count(x + y) AS hospitals,
    CASE WHEN hospitals >= 3
        AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1
        AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y)
    END AS correlation
FROM (
    SELECT
        unnest(['All', a.region]) AS scope,
        a.metric AS metric_a,
        b.metric AS metric_b,
        a.figure AS x,
        b.figure AS y
    FROM figures AS a
    JOIN figures AS b ON a.facility_id = b.facility_id AND a.place < b.place
)
GROUP BY scope, metric_a, metric_b
