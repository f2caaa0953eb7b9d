SELECT
    facility_id,
    avg(score) FILTER (measure_id = 'HAI_1_SIR') AS hai_1_sir,
    avg(score) FILTER (measure_id = 'HAI_2_SIR') AS hai_2_sir,
    avg(score) FILTER (measure_id = 'HAI_3_SIR') AS hai_3_sir,
    avg(score) FILTER (measure_id = 'HAI_4_SIR') AS hai_4_sir,
    avg(score) FILTER (measure_id = 'HAI_5_SIR') AS hai_5_sir,
    avg(score) FILTER (measure_id = 'HAI_6_SIR') AS hai_6_sir
FROM scoring_rows
WHERE dataset = 'infection' AND facility_id IS NOT NULL AND score IS NOT NULL
GROUP BY facility_id
