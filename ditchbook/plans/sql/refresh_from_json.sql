-- uses: classify_schedule_responses, read_schedule_json
WITH applied AS (
    SELECT r.seq, r.request_key, r.fetched_at
    FROM schedule_responses r
    JOIN classify_schedule_responses USING (seq)
    JOIN upsert_subdivisions s ON s.id = r.request_key
    WHERE outcome IN ('ok', 'not_found')
      AND (last_scraped_at IS NULL OR last_scraped_at < TIMESTAMPTZ '2024-01-24 00:00:00+00')
), writes AS (
    SELECT * FROM api_addresses
    UNION ALL BY NAME
    SELECT *, member_id AS id, fetched_at AS first_seen_at, fetched_at AS last_seen_at
    FROM read_schedule_json SEMI JOIN applied USING (seq)
)
SELECT 'address' AS entity, id,
       last(subdivision_id ORDER BY seq NULLS FIRST, position) AS subdivision_id,
       last(address ORDER BY seq NULLS FIRST, position) AS value,
       first(first_seen_at ORDER BY seq NULLS FIRST, position) AS first_seen_at,
       last(last_seen_at ORDER BY seq NULLS FIRST, position) AS last_seen_at,
       NULL::TIMESTAMPTZ AS last_scraped_at
FROM writes GROUP BY id
UNION ALL
SELECT 'subdivision', id, NULL, name, first_seen_at, last_seen_at,
       coalesce((SELECT last(fetched_at ORDER BY seq) FROM applied WHERE request_key = id),
                last_scraped_at)
FROM upsert_subdivisions
