-- uses: decoded_schedules
SELECT request_key, first(seq ORDER BY fetched_at, seq) AS first_seq, min(fetched_at) AS started_at,
       max(fetched_at) FILTER (reason IS NOT NULL) AS ended_at, count(reason) AS failure_count,
       max(fetched_at) FILTER (reason IS NULL) AS recovered_at
FROM (SELECT request_key, seq, fetched_at, reason,
             count(*) FILTER (reason IS NULL)
                 OVER (PARTITION BY request_key ORDER BY fetched_at DESC, seq DESC) AS still_to_come
      FROM decoded_schedules)
GROUP BY request_key, still_to_come HAVING failure_count >= 3
