-- uses: address_keys, stored_page_addresses
SELECT address_id,
       CASE WHEN count(a.id) = 0 THEN 'page' WHEN count(p.address) = 0 THEN 'api'
            ELSE 'both' END AS found_in,
       count(a.id) AS member_count, max(a.last_seen_at) AS api_last_seen_at,
       max(p.last_seen_at) AS page_last_seen_at
FROM (SELECT id, address_id, last_seen_at FROM address_keys JOIN api_addresses USING (id)
      WHERE address_id IS NOT NULL) a
FULL JOIN stored_page_addresses p USING (address_id)
GROUP BY ALL
