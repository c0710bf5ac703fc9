-- uses: read_catalog_json
SELECT * EXCLUDE (fetched_at), TIMESTAMPTZ '2024-01-31 00:00:00+00' AS first_seen_at,
       first_seen_at AS last_seen_at
FROM read_catalog_json
