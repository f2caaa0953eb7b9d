-- Every row of the four measure tables with its cells read.
SELECT
    dataset,
    row_no,
    clean_id(facility_id) AS facility_id,
    measure_id AS raw_measure_id,
    cleaned(measure_id) AS measure_id,
    to_number(score) AS score,
    to_number(completed_surveys) AS completed_surveys,
    cleaned(compared_to_national) AS compared_to_national,
    cleaned(start_date) AS start_date,
    cleaned(end_date) AS end_date
FROM (
    SELECT 'spending' AS dataset, * FROM spending_measures
    UNION ALL BY NAME SELECT 'survey' AS dataset, *, star_rating AS score FROM survey_measures
    UNION ALL BY NAME SELECT 'readmission' AS dataset, * FROM readmission_measures
    UNION ALL BY NAME SELECT 'infection' AS dataset, * FROM infection_measures
)
