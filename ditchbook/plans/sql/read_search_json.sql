-- uses: decoded_searches
SELECT seq, request_key AS term, position::INT AS position,
       item ->> '$.waterAccountNumber' AS account_number,
       item ->> '$.completeAddress' AS complete_address,
       item ->> '$.subdivisionId' AS subdivision_id, fetched_at
FROM (SELECT seq, request_key, fetched_at,
             unnest(items) AS item, generate_subscripts(items, 1) AS position
      FROM decoded_searches WHERE reason IS NULL)
