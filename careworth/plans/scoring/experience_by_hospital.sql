WITH firsts AS (
    SELECT *
    FROM scoring_rows
    WHERE dataset = 'survey' AND facility_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id ORDER BY row_no) = 1
)
SELECT
    facility_id,
    coalesce(overall.score, recommend.score) AS experience_star,
    overall.completed_surveys,
    recommend.score AS recommend_star
FROM (FROM firsts WHERE measure_id = 'H_HSP_RATING_STAR_RATING') AS overall
FULL JOIN (FROM firsts WHERE measure_id = 'H_RECMND_STAR_RATING') AS recommend USING (facility_id)
