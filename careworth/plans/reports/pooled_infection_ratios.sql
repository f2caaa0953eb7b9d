SELECT
    state,
    infection_kind::BIGINT AS infection_kind,
    count(*) AS hospitals,
    sum(own_observed) AS observed,
    sum(own_expected) AS expected,
    observed / expected AS pooled_sir
FROM (
    SELECT
        facility_id,
        measure_id[5] AS infection_kind,
        avg(score) FILTER (ends_with(measure_id, 'NUMERATOR')) AS own_observed,
        avg(score) FILTER (ends_with(measure_id, 'EXPECTED')) AS own_expected
    FROM measure_rows
    WHERE dataset = 'infection'
        AND regexp_full_match(raw_measure_id, 'HAI_[1-6]_(NUMERATOR|EXPECTED)')
    GROUP BY ALL
)
JOIN clean_roster USING (facility_id)
WHERE state IS NOT NULL AND own_observed >= 0 AND own_expected > 0
GROUP BY state, infection_kind
