SELECT * REPLACE (INSTANT(first_seen_at) AS first_seen_at, INSTANT(last_seen_at) AS last_seen_at)
FROM page_addresses
