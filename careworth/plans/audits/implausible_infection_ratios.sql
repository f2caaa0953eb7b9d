SELECT
    *,
    CASE
        WHEN ratio < 0 THEN 'negative'
        WHEN observed NOT BETWEEN greatest(ratio - 0.000500001, 0) * (expected - 0.000500001)
            AND (ratio + 0.000500001) * (expected + 0.000500001) THEN 'contradicts_counts'
        WHEN ratio NOT BETWEEN lower_limit - 0.000500001 AND upper_limit + 0.000500001
            THEN 'outside_limits'
    END AS problem
FROM (
    SELECT
        facility_id,
        try_cast(measure_id[5] AS BIGINT) AS infection_kind,
        avg(score) FILTER (ends_with(measure_id, 'SIR')) AS ratio,
        avg(score) FILTER (ends_with(measure_id, 'NUMERATOR')) AS observed,
        avg(score) FILTER (ends_with(measure_id, 'EXPECTED')) AS expected,
        avg(score) FILTER (ends_with(measure_id, 'LOWER')) AS lower_limit,
        avg(score) FILTER (ends_with(measure_id, 'UPPER')) AS upper_limit
    FROM measure_rows
    WHERE dataset = 'infection'
        AND facility_id IN (SELECT facility_id FROM clean_roster)
        AND regexp_full_match(raw_measure_id, 'HAI_[1-6]_(SIR|NUMERATOR|EXPECTED|LOWER|UPPER)')
    GROUP BY ALL
)
WHERE ratio IS NOT NULL AND problem IS NOT NULL
