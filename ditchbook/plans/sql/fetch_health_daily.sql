-- uses: landed_responses
SELECT endpoint, day, count(*) AS request_count,
       count(*) FILTER (status IS NULL) AS no_answer_count,
       count(*) FILTER (status = 404) AS not_found_count,
       count(*) FILTER (NOT answered AND status <> 404) AS error_count,
       count(*) FILTER (answered AND NOT is_json) AS bad_json_count,
       count(*) FILTER (answered AND is_json) AS ok_count,
       (count(*) - ok_count - count(*) FILTER (status = 404 AND is_schedule))
           / nullif(count(*), 0) AS failure_rate
FROM (SELECT endpoint, status, UTC_CLOCK(fetched_at)::DATE AS day,
             endpoint = 'schedule' AS is_schedule, status NOT BETWEEN 400 AND 599 AS answered,
             coalesce(json_valid(body), false) AS is_json
      FROM landed_responses)
GROUP BY ROLLUP (endpoint, day)
