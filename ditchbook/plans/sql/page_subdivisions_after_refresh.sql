-- uses: readable_pages, listed_subdivisions
SELECT subdivision_id, last(name ORDER BY seq NULLS FIRST) AS name,
       first(first_at ORDER BY seq NULLS FIRST) AS first_seen_at,
       last(last_at ORDER BY seq NULLS FIRST) AS last_seen_at
FROM (SELECT subdivision_id, name, INSTANT(first_seen_at) AS first_at,
             INSTANT(last_seen_at) AS last_at, NULL::BIGINT AS seq
      FROM page_subdivisions
      UNION ALL
      SELECT id, name, fetched_at, fetched_at, seq
      FROM readable_pages JOIN listed_subdivisions ON id = request_key)
GROUP BY subdivision_id
