WITH states AS (
    SELECT
        state,
        count(*) AS hospitals,
        [
            avg(experience_star), avg(readmission_rate), avg(hai_sir_avg),
            avg(mspb), avg(quality), avg(value_score)
        ] AS means
    FROM value_master
    WHERE state IS NOT NULL
    GROUP BY state
), rounded AS (
    SELECT
        *,
        [round_even(if(hospitals > 2, round(mean, 9), mean) * 1000, 0) / 1000 FOR mean IN means]
            AS published
    FROM states
)
SELECT
    row_number() OVER (ORDER BY round(means[6], 9) DESC NULLS LAST, state) AS sort_position,
    state,
    hospitals,
    published[1] AS avg_experience,
    published[2] AS avg_readmission,
    published[3] AS avg_hai_sir,
    published[4] AS avg_mspb,
    published[5] AS avg_quality,
    published[6] AS avg_value
FROM rounded
