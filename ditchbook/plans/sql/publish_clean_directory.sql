-- uses: dedupe_addresses
SELECT row_number() OVER (ORDER BY address) AS position, a.id, address, subdivision_id,
       name AS subdivision_name
FROM dedupe_addresses a LEFT JOIN api_subdivisions s ON s.id = subdivision_id
WHERE length(address) >= 3
