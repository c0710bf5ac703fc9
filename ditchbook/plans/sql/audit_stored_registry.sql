-- uses: stream_address_upserts, stream_schedule_ingest, rebuild_addresses_from_archive
WITH members AS (
    SELECT 'api_addresses' AS table_name, * FROM api_addresses
    UNION ALL SELECT 'stream_address_upserts', * FROM stream_address_upserts
    UNION ALL SELECT 'rebuild_addresses_from_archive', * FROM rebuild_addresses_from_archive
    UNION ALL
    SELECT 'stream_schedule_ingest', id, subdivision_id, value, first_seen_at, last_seen_at
    FROM stream_schedule_ingest WHERE entity = 'address'
), required AS (
    SELECT table_name, id AS row_id,
           to_json(struct_pack(id, address, first_seen_at, last_seen_at)) AS cells
    FROM members
    UNION ALL
    SELECT 'api_subdivisions', id, to_json(struct_pack(id, name, first_seen_at, last_seen_at))
    FROM api_subdivisions
    UNION ALL SELECT 'page_subdivisions', subdivision_id, to_json(r) FROM page_subdivisions r
    UNION ALL SELECT 'page_addresses', address_id, to_json(r) FROM page_addresses r
)
SELECT table_name, row_id, column_name, 'not_null' AS rule, NULL::VARCHAR AS value
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM required)
WHERE (cells ->> column_name) IS NULL
UNION ALL
SELECT table_name, id, 'subdivision_id', 'foreign_key', subdivision_id FROM members
WHERE subdivision_id IS NOT NULL AND subdivision_id NOT IN (SELECT id FROM api_subdivisions)
