-- uses: named_page_addresses
SELECT count(*) FILTER (has_page) AS successful, count(*) FILTER (NOT has_page) AS failed,
       (SELECT count(*) FROM named_page_addresses) AS total_addresses
FROM (SELECT id IN (SELECT request_key FROM readable_pages) AS has_page FROM listed_subdivisions)
