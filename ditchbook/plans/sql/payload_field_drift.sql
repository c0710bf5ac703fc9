WITH bodies AS (
    SELECT seq, fetched_at, try_cast(body AS JSON) AS doc FROM schedule_responses
    WHERE status NOT BETWEEN 400 AND 599 AND json_type(doc) = 'OBJECT'
), objects AS (
    SELECT 'schedule' AS level, * FROM bodies
    UNION ALL
    SELECT 'line', seq, fetched_at, unnest(json_extract(doc, '$.scheduleDetails[*]')) FROM bodies
)
SELECT level, field,
       if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number',
          if(kind = 'VARCHAR', 'string', lower(kind))) AS json_type,
       count(*) AS occurrence_count, count(DISTINCT seq) AS response_count,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT level, seq, fetched_at, unnest(json_keys(doc)) AS field,
             unnest(json_type(doc, '$.*')) AS kind
      FROM objects WHERE json_type(doc) = 'OBJECT')
GROUP BY ALL
