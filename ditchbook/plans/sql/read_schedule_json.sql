-- uses: decoded_schedules
SELECT seq, request_key, position::INT AS position, subdivision_id,
       item ->> '$.memberId' AS member_id, item ->> '$.address' AS address, fetched_at
FROM (SELECT seq, request_key, subdivision_id, fetched_at,
             unnest(items) AS item, generate_subscripts(items, 1) AS position
      FROM decoded_schedules)
