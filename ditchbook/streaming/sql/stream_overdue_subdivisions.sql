-- uses: decoded_schedules
SELECT id, refreshed_at,
       (SELECT count(reason) FROM decoded_schedules
        WHERE request_key = id AND coalesce(fetched_at > refreshed_at, true)) AS failures_since
FROM (SELECT id, max(last_scraped_at) AS refreshed_at
      FROM (SELECT id, last_scraped_at FROM api_subdivisions
            UNION ALL
            SELECT request_key, if(reason IS NULL, fetched_at, NULL) FROM decoded_schedules)
      GROUP BY id)
WHERE refreshed_at IS NULL
   OR refreshed_at + INTERVAL 168 HOURS < (SELECT max(fetched_at) FROM schedule_responses)
