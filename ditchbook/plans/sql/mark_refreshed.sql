-- uses: decoded_schedules
SELECT s.* REPLACE (coalesce(marked_at, last_scraped_at) AS last_scraped_at)
FROM api_subdivisions s
LEFT JOIN (SELECT request_key AS id, last(fetched_at ORDER BY seq) AS marked_at
           FROM decoded_schedules WHERE reason IS NULL GROUP BY request_key) USING (id)
