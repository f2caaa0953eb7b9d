SELECT
    geo_level,
    region,
    state,
    county,
    count(*) AS hospitals,
    count(*) FILTER (focus_flag <> 'Ok / review later') AS flagged,
    avg(experience_star) AS avg_experience,
    avg(readmission_rate) AS avg_readmission,
    avg(hai_sir_avg) AS avg_hai_sir,
    avg(mspb) AS avg_mspb,
    avg(quality) AS avg_quality,
    avg(value_score) AS avg_value
FROM (
    SELECT 'nation' AS geo_level, * EXCLUDE (region, state, county) FROM value_master
    UNION ALL BY NAME
    SELECT 'region' AS geo_level, * EXCLUDE (state, county) FROM value_master
    UNION ALL BY NAME
    SELECT 'state' AS geo_level, * EXCLUDE (county) FROM value_master WHERE state IS NOT NULL
    UNION ALL BY NAME
    SELECT 'county' AS geo_level, * FROM value_master WHERE state || county IS NOT NULL
)
GROUP BY ALL
