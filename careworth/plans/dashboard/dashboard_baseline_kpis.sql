-- Means of whole thousandths are exact where they fall on a tie.
SELECT
    count(*) AS hospitals,
    count(value_score) AS scored,
    count(*) FILTER (focus_flag <> 'Ok / review later') AS flagged,
    round_even(avg(round(experience_star * 1000)) FILTER (value_score IS NOT NULL) / 10, 0) / 100
        AS avg_experience,
    round_even(avg(round(mspb * 1000)) FILTER (value_score IS NOT NULL), 0) / 1000 AS avg_mspb,
    round_even(avg(round(value_score * 1000)) / 100, 0) / 10 AS avg_value
FROM dashboard_records
