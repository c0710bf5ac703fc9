-- uses: quarantine_failed_pages, extract_subdivision_options
WITH captured AS (
    SELECT seq, request_key AS district, fetched_at,
           date_trunc('week', UTC_CLOCK(fetched_at))::DATE AS week_start,
           seq NOT IN (SELECT seq FROM quarantine_failed_pages
                       WHERE reason = 'no_options') AS readable,
           (SELECT count(DISTINCT id) FROM extract_subdivision_options o
            WHERE o.seq = c.seq) AS size
    FROM catalog_pages c
), alerts AS (
    SELECT district, week_start, count(*) AS page_count
    FROM captured GROUP BY ALL HAVING NOT bool_or(readable)
)
SELECT a.*, max(c.fetched_at) AS last_readable_at,
       last(c.size ORDER BY c.fetched_at, c.seq) AS subdivision_count
FROM alerts a
LEFT JOIN captured c ON c.readable AND c.district = a.district AND c.week_start < a.week_start
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, count(*), NULL, NULL FROM captured HAVING NOT coalesce(bool_or(readable), false)
