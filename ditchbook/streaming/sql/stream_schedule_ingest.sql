-- uses: rebuild_addresses_from_archive
SELECT 'address' AS entity, id,
       last(subdivision_id ORDER BY r.last_seen_at, is_new) AS subdivision_id,
       last(address ORDER BY r.last_seen_at, is_new) AS value,
       min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at,
       NULL::TIMESTAMPTZ AS last_scraped_at
FROM (SELECT *, false AS is_new FROM api_addresses
      UNION ALL SELECT *, true FROM rebuild_addresses_from_archive) r
GROUP BY id
UNION ALL
SELECT 'subdivision', id, NULL, name, first_seen_at, last_seen_at,
       greatest(last_scraped_at, (SELECT max(fetched_at) FROM decoded_schedules
                                  WHERE request_key = id AND reason IS NULL))
FROM api_subdivisions
