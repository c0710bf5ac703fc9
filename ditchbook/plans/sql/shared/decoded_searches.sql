WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS doc,
           CASE json_type(doc) WHEN 'OBJECT' THEN [doc]
                               WHEN 'ARRAY' THEN json_extract(doc, '$[*]') END AS items
    FROM search_responses
)
SELECT *, CASE WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'http_error'
               WHEN items IS NULL THEN 'bad_json' END AS reason
FROM parsed
