-- uses: stored_page_addresses
SELECT 'page_subdivisions' AS table_name, subdivision_id AS id, subdivision_id, name AS value,
       INSTANT(first_seen_at) AS first_seen_at, INSTANT(last_seen_at) AS last_seen_at
FROM page_subdivisions
UNION ALL SELECT 'page_addresses', * FROM stored_page_addresses
