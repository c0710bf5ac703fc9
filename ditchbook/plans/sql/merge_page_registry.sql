-- uses: stored_page_addresses
WITH page AS (
    SELECT *, coalesce(
        (SELECT s.id FROM api_subdivisions s WHERE s.id = p.parent),
        (SELECT if(count(*) = 1, min(s.id), NULL) FROM api_subdivisions s
         WHERE NORMALIZED(s.name) = NORMALIZED(p.parent))) AS real_id
    FROM (SELECT 'subdivision' AS entity, subdivision_id AS id, subdivision_id AS parent,
                 name AS value, '' AS text, first_seen_at, last_seen_at
          FROM page_subdivisions
          UNION ALL
          SELECT 'address', address_id, subdivision_id, address, NORMALIZED(address),
                 first_seen_at, last_seen_at
          FROM stored_page_addresses) p
), api AS (
    SELECT 'subdivision' AS entity, id, id AS real_id, name AS value, '' AS text,
           first_seen_at, last_seen_at, last_scraped_at
    FROM api_subdivisions
    UNION ALL
    SELECT 'address', id, subdivision_id, address, NORMALIZED(address),
           first_seen_at, last_seen_at, NULL
    FROM api_addresses
)
SELECT entity, if(count(p.id) > 0, 'both', 'api') AS origin, a.id,
       if(entity = 'address', real_id, NULL) AS subdivision_id, a.value,
       min(least(a.first_seen_at, p.first_seen_at)) AS first_seen_at,
       max(greatest(a.last_seen_at, p.last_seen_at)) AS last_seen_at, last_scraped_at
FROM api a LEFT JOIN page p USING (entity, real_id, text) GROUP BY ALL
UNION ALL
SELECT entity, 'page', id, if(entity = 'address', coalesce(real_id, parent), NULL), value,
       first_seen_at, last_seen_at, NULL
FROM page ANTI JOIN api USING (entity, real_id, text)
