-- uses: decoded_schedules, upsert_subdivisions
SELECT seq, request_key,
       CASE WHEN status = 404 THEN 'not_found'
            WHEN reason IS NOT NULL THEN reason
            WHEN len(items) > 0 AND subdivision_id IS NOT NULL
                 AND subdivision_id NOT IN (SELECT id FROM upsert_subdivisions)
            THEN 'unknown_parent'
            ELSE 'ok' END AS outcome,
       len(items) AS line_count
FROM decoded_schedules
