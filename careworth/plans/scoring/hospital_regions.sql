SELECT facility_id, state, coalesce(region, 'Other') AS region
FROM clean_roster
LEFT JOIN state_regions ON code = trimmed(state)
