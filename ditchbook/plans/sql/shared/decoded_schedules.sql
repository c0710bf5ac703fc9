WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS doc,
           status IS NULL OR (status BETWEEN 400 AND 599 AND status <> 404) AS failed
    FROM schedule_responses
), shaped AS (
    SELECT *, CASE WHEN status <> 404 THEN doc ->> '$.subdivisionId' END AS subdivision_id,
           CASE WHEN status = 404 THEN []
                WHEN NOT failed AND json_type(doc) = 'OBJECT'
                     AND coalesce(json_type(doc, '$.scheduleDetails'), 'NULL') IN ('ARRAY', 'NULL')
                THEN json_extract(doc, '$.scheduleDetails[*]') END AS items
    FROM parsed
)
SELECT *, CASE WHEN failed THEN 'http_error'
               WHEN items IS NULL THEN 'bad_json'
               WHEN len(list_filter(items, lambda e: (e ->> '$.memberId') IS NULL
                                                  OR (e ->> '$.address') IS NULL)) > 0
               THEN 'null_value' END AS reason
FROM shaped
