-- uses: extract_subdivision_options
SELECT id, last(name ORDER BY seq, position) AS name FROM extract_subdivision_options GROUP BY id
