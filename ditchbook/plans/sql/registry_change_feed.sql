-- uses: folded_sightings
SELECT id, CASE WHEN a.id IS NULL THEN 'insert'
                WHEN s.last_seen_at < a.last_seen_at THEN NULL
                WHEN s.subdivision_id IS DISTINCT FROM a.subdivision_id THEN 'move'
                WHEN s.address <> a.address THEN 'respell' END AS change,
       a.subdivision_id AS old_subdivision_id, a.address AS old_address,
       s.subdivision_id AS new_subdivision_id, s.address AS new_address,
       s.last_seen_at AS observed_at
FROM folded_sightings s LEFT JOIN api_addresses a USING (id)
WHERE change IS NOT NULL
