SELECT
    row_no,
    facility_id,
    CASE
        WHEN facility_id IS NULL THEN 'no_id'
        WHEN differences = 0 THEN 'repeat'
        ELSE 'conflict'
    END AS reason,
    kept_row_no,
    CASE WHEN facility_id IS NOT NULL THEN differences END AS differing_columns
FROM (
    SELECT
        own.row_no,
        facility_id,
        kept.row_no AS kept_row_no,
        (own.facility_name IS DISTINCT FROM kept.facility_name)::BIGINT
            + (own.address IS DISTINCT FROM kept.address)::BIGINT
            + (own.city IS DISTINCT FROM kept.city)::BIGINT
            + (own.state IS DISTINCT FROM kept.state)::BIGINT
            + (own.zip_code IS DISTINCT FROM kept.zip_code)::BIGINT
            + (own.county IS DISTINCT FROM kept.county)::BIGINT
            + (own.hospital_type IS DISTINCT FROM kept.hospital_type)::BIGINT
            + (own.ownership IS DISTINCT FROM kept.ownership)::BIGINT
            + (own.emergency_services IS DISTINCT FROM kept.emergency_services)::BIGINT
            + (own.overall_rating IS DISTINCT FROM kept.overall_rating)::BIGINT AS differences
    FROM roster_rows AS own
    LEFT JOIN clean_roster AS kept USING (facility_id)
    WHERE own.row_no IS DISTINCT FROM kept.row_no
)
