-- uses: stored_page_addresses, named_page_addresses
SELECT address_id, first(subdivision_id ORDER BY seq NULLS FIRST, position) AS subdivision_id,
       first(address ORDER BY seq NULLS FIRST, position) AS address,
       first(first_seen_at ORDER BY seq NULLS FIRST, position) AS first_seen_at,
       last(last_seen_at ORDER BY seq NULLS FIRST, position) AS last_seen_at
FROM (SELECT * FROM stored_page_addresses
      UNION ALL BY NAME
      SELECT *, fetched_at AS first_seen_at, fetched_at AS last_seen_at FROM named_page_addresses)
GROUP BY address_id
