-- uses: complete_sightings
SELECT member_id, last(subdivision_id ORDER BY observed_at, seq) AS subdivision_id,
       last(s.address ORDER BY observed_at, seq) AS address,
       first(s.address ORDER BY observed_at, seq) AS first_address,
       min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at,
       count(*) AS sighting_count
FROM complete_sightings s GROUP BY member_id
