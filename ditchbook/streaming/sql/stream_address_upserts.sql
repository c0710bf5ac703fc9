-- uses: folded_sightings
SELECT id, last(subdivision_id ORDER BY r.last_seen_at, is_new) AS subdivision_id,
       last(address ORDER BY r.last_seen_at, is_new) AS address,
       min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
FROM (SELECT *, false AS is_new FROM api_addresses UNION ALL SELECT *, true FROM folded_sightings) r
GROUP BY id
