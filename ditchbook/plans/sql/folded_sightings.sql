-- uses: collapse_sightings
SELECT member_id AS id, subdivision_id, address, first_seen_at, last_seen_at FROM collapse_sightings
