-- uses: catalog_elements
SELECT seq, request_key AS district, position, id, name, fetched_at
FROM catalog_elements JOIN decoded_catalogs USING (seq)
WHERE reason IS NULL
