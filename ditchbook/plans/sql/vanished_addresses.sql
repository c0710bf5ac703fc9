SELECT a.id, subdivision_id, address, a.last_seen_at, last_scraped_at,
       (epoch_us(last_scraped_at) - epoch_us(a.last_seen_at)) // 86400000000 AS days_missing
FROM api_addresses a JOIN api_subdivisions s ON subdivision_id = s.id
WHERE a.last_seen_at + INTERVAL 1 HOUR < last_scraped_at
