-- uses: landed_responses
SELECT endpoint, seq,
       CASE WHEN status = 404 AND endpoint = 'schedule' THEN 'empty_schedule'
            WHEN status NOT BETWEEN 400 AND 599 THEN 'payload' ELSE 'http_error' END AS meaning
FROM landed_responses
