-- uses: read_search_json
WITH latest AS (
    SELECT *, split_part(complete_address, ',', 1) AS before_town FROM read_search_json
    WHERE account_number IS NOT NULL AND complete_address IS NOT NULL
      AND subdivision_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_number
                               ORDER BY fetched_at DESC, seq DESC, position DESC) = 1
)
SELECT account_number, subdivision_id, street_address, count(id) AS candidate_count,
       if(count(id) = 1, min(id), NULL) AS member_id
FROM (SELECT *, NORMALIZED(before_town) AS street_address FROM latest)
LEFT JOIN (SELECT *, NORMALIZED(address) AS street_address FROM api_addresses)
    USING (subdivision_id, street_address)
GROUP BY ALL
