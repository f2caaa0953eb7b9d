-- Each valid roster revision once, with its cells read.
SELECT DISTINCT
    revision_id,
    published_at,
    change_type,
    clean_id(facility_id) AS facility_id,
    unblanked(facility_name) AS facility_name,
    unblanked(address) AS address,
    unblanked(city) AS city,
    unblanked(state) AS state,
    unblanked(zip_code) AS zip_code,
    unblanked(county) AS county,
    unblanked(hospital_type) AS hospital_type,
    unblanked(ownership) AS ownership,
    unblanked(emergency_services) AS emergency_services,
    to_number(overall_rating) AS overall_rating
FROM roster_revisions
WHERE change_type IN ('upsert', 'delete')
    AND clean_id(facility_id) IS NOT NULL
    AND published_at IS NOT NULL
