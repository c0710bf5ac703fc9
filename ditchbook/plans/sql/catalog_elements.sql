-- uses: decoded_catalogs
SELECT seq, position::INT AS position, item ->> '$.id' AS id, item ->> '$.name' AS name
FROM (SELECT seq, unnest(items) AS item, generate_subscripts(items, 1) AS position
      FROM decoded_catalogs WHERE status NOT BETWEEN 400 AND 599)
