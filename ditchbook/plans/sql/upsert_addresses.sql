-- uses: complete_sightings
SELECT id, last(subdivision_id ORDER BY seq NULLS FIRST) AS subdivision_id,
       last(address ORDER BY seq NULLS FIRST) AS address,
       first(first_seen_at ORDER BY seq NULLS FIRST) AS first_seen_at,
       last(last_seen_at ORDER BY seq NULLS FIRST) AS last_seen_at
FROM (SELECT * FROM api_addresses
      UNION ALL BY NAME
      SELECT *, member_id AS id, observed_at AS first_seen_at, observed_at AS last_seen_at
      FROM complete_sightings
      WHERE subdivision_id IS NULL OR subdivision_id IN (SELECT s.id FROM api_subdivisions s))
GROUP BY id
