WITH figures AS (
    SELECT
        facility_id,
        unnest(['mspb', 'readmission_rate', 'hai_sir_avg']) AS metric,
        hospital_type,
        unnest([mspb, readmission_rate, hai_sir_avg]) AS metric_value
    FROM value_master
), quartiles AS (
    SELECT
        metric,
        hospital_type,
        quantile_cont(metric_value, 0.25) AS q1,
        quantile_cont(metric_value, 0.75) AS q3
    FROM figures
    GROUP BY ALL
)
SELECT
    figures.*,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    if(metric_value < lower_fence, 'low', 'high') AS side
FROM figures
JOIN quartiles USING (metric, hospital_type)
WHERE metric_value < lower_fence - 1e-9 OR metric_value > upper_fence + 1e-9
