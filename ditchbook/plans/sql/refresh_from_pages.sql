-- uses: page_subdivisions_after_refresh, page_addresses_after_refresh
SELECT 'subdivision' AS entity, subdivision_id AS id, subdivision_id, name AS value,
       first_seen_at, last_seen_at
FROM page_subdivisions_after_refresh
UNION ALL SELECT 'address', * FROM page_addresses_after_refresh
