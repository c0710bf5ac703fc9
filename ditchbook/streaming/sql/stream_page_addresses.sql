-- uses: stored_page_addresses, extract_schedule_addresses
SELECT address_id,
       first(subdivision_id ORDER BY fetched_at NULLS FIRST, seq, position) AS subdivision_id,
       first(address ORDER BY fetched_at NULLS FIRST, seq, position) AS address,
       min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
FROM (SELECT * FROM stored_page_addresses
      UNION ALL BY NAME
      SELECT *, fetched_at AS first_seen_at, fetched_at AS last_seen_at
      FROM extract_schedule_addresses)
GROUP BY address_id
