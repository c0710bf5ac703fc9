-- uses: complete_sightings
SELECT member_id, subdivision_id, name AS subdivision_name, address, observed_at AS first_seen_at
FROM complete_sightings LEFT JOIN api_subdivisions ON id = subdivision_id
WHERE member_id NOT IN (SELECT id FROM api_addresses)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY observed_at, seq) = 1
