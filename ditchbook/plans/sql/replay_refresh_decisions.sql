-- uses: decoded_schedules
WITH RECURSIVE attempts AS (
    SELECT seq, request_key, fetched_at, reason,
           row_number() OVER (PARTITION BY request_key ORDER BY fetched_at, seq) AS turn
    FROM decoded_schedules
), replay AS (
    SELECT DISTINCT NULL::BIGINT AS seq, request_key, NULL::TIMESTAMPTZ AS fetched_at,
           NULL::VARCHAR AS action, last_scraped_at AS mark_after, 0::BIGINT AS turn
    FROM attempts LEFT JOIN api_subdivisions ON id = request_key
    UNION ALL
    SELECT a.seq, a.request_key, a.fetched_at,
           CASE WHEN mark_after + INTERVAL 168 HOURS >= a.fetched_at THEN 'not_due'
                WHEN reason IS NULL THEN 'refreshed' ELSE 'failed' END AS decision,
           if(decision = 'refreshed', a.fetched_at, mark_after), a.turn
    FROM replay r JOIN attempts a ON a.request_key = r.request_key AND a.turn = r.turn + 1
)
SELECT * EXCLUDE (turn) FROM replay WHERE turn > 0
