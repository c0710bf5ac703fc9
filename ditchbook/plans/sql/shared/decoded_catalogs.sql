WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
                   THEN json_extract(try_cast(body AS JSON), '$[*]') END AS items
    FROM catalog_responses
)
SELECT *, CASE WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'http_error'
               WHEN items IS NULL THEN 'bad_json'
               WHEN len(list_filter(items, lambda e: (e ->> '$.id') IS NULL
                                                  OR (e ->> '$.name') IS NULL)) > 0
               THEN 'null_value' END AS reason
FROM parsed
