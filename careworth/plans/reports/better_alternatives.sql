SELECT
    facility_id,
    mspb,
    quality,
    cheaper_peers,
    best.facility_id AS alternative_id,
    best.mspb AS alternative_mspb,
    best.quality AS alternative_quality
FROM (
    SELECT
        own.facility_id,
        own.mspb,
        own.quality,
        count(peer.facility_id) AS cheaper_peers,
        first(
            struct_pack(peer.facility_id, peer.mspb, peer.quality)
            ORDER BY round(peer.quality, 6) DESC, round(peer.mspb, 6), peer.row_no
        ) FILTER (round(peer.quality, 6) > round(own.quality, 6)) AS best
    FROM scored_hospitals AS own
    LEFT JOIN scored_hospitals AS peer
        ON peer.state = own.state
        AND peer.county = own.county
        AND peer.hospital_type = own.hospital_type
        AND peer.value_score IS NOT NULL
        AND round(peer.mspb, 6) < round(own.mspb, 6)
    WHERE own.focus_flag <> 'Ok / review later'
    GROUP BY ALL
)
