-- uses: address_holders
SELECT s.id, name, last_scraped_at, count(h.id) AS member_count,
       count(DISTINCT address) AS address_count,
       count(*) FILTER (length(address) < 3) AS short_count,
       count(*) FILTER (h.member_count > 1) AS shared_count, max(h.last_seen_at) AS newest_seen_at
FROM api_subdivisions s LEFT JOIN address_holders h ON subdivision_id = s.id
GROUP BY s.id, name, last_scraped_at
