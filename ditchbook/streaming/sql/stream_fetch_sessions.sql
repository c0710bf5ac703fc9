-- uses: decoded_schedules
WITH attempts AS (
    SELECT request_key, fetched_at, seq, status, failed,
           lag(fetched_at) OVER (PARTITION BY request_key ORDER BY fetched_at, seq)
               + INTERVAL 30 MINUTES < fetched_at AS opens
    FROM decoded_schedules
)
SELECT request_key, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS attempt_count, count(*) FILTER (failed) AS error_count,
       last(status ORDER BY fetched_at, seq) AS last_status
FROM (SELECT *, count(*) FILTER (opens)
                    OVER (PARTITION BY request_key ORDER BY fetched_at, seq) AS burst
      FROM attempts)
GROUP BY request_key, burst
