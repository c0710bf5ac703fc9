-- uses: read_catalog_json
WITH entries AS (
    SELECT seq, id, last(name ORDER BY position) AS name FROM read_catalog_json GROUP BY seq, id
), pairs AS (
    SELECT seq, lag(seq) OVER (PARTITION BY request_key ORDER BY fetched_at, seq) AS previous_seq
    FROM decoded_catalogs WHERE reason IS NULL QUALIFY previous_seq IS NOT NULL
)
SELECT seq, request_key AS district, fetched_at, id,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'renamed' END AS change,
       old_name, new_name
FROM (SELECT * FROM (SELECT p.seq, id, name AS old_name
                     FROM pairs p JOIN entries e ON e.seq = previous_seq)
      FULL JOIN (SELECT seq, id, name AS new_name FROM pairs JOIN entries USING (seq))
          USING (seq, id))
JOIN catalog_responses USING (seq)
WHERE old_name IS DISTINCT FROM new_name
