-- uses: read_catalog_json
SELECT id, last(name ORDER BY seq NULLS FIRST, position) AS name,
       first(first_seen_at ORDER BY seq NULLS FIRST, position) AS first_seen_at,
       last(last_seen_at ORDER BY seq NULLS FIRST, position) AS last_seen_at,
       max(last_scraped_at) AS last_scraped_at
FROM (SELECT * FROM api_subdivisions
      UNION ALL BY NAME
      SELECT *, fetched_at AS first_seen_at, fetched_at AS last_seen_at FROM read_catalog_json)
GROUP BY id
