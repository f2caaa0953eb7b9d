-- The measure rows that scoring uses.
SELECT *
FROM measure_rows
WHERE CASE dataset
    WHEN 'spending' THEN measure_id = 'MSPB-1'
    WHEN 'survey' THEN raw_measure_id IN ('H_HSP_RATING_STAR_RATING', 'H_RECMND_STAR_RATING')
    WHEN 'readmission' THEN measure_id = 'Hybrid_HWR'
    WHEN 'infection' THEN regexp_full_match(raw_measure_id, 'HAI_[1-6]_SIR')
END
