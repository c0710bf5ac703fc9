-- uses: option_ids
SELECT seq, request_key AS district,
       row_number() OVER (PARTITION BY seq ORDER BY o.position)::INT AS position,
       id, label AS name, fetched_at
FROM option_ids o JOIN catalog_pages USING (seq)
