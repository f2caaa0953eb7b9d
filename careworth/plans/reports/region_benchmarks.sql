SELECT
    row_number() OVER (ORDER BY round(avg_value, 9) DESC NULLS LAST, region) AS sort_position,
    * EXCLUDE (geo_level, state, county, flagged)
FROM geography_benchmarks
WHERE geo_level = 'region'
