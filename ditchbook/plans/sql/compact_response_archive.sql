SELECT request_key, first(seq ORDER BY fetched_at, seq) AS first_seq, status, body,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS response_count
FROM (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at, seq)
                - row_number() OVER (PARTITION BY request_key, status, body
                                     ORDER BY fetched_at, seq) AS island
      FROM schedule_responses)
GROUP BY request_key, status, body, island
