-- uses: normalized_addresses
WITH spelled AS (
    SELECT id, address, regexp_extract_all(normalized, '(?s).') AS symbols FROM normalized_addresses
), steps AS (
    SELECT id, address, unnest(list_prepend('start', symbols)) AS a,
           unnest(list_append(symbols, 'end')) AS b
    FROM spelled
), alphabet AS (
    SELECT DISTINCT unnest(symbols) FROM spelled
)
SELECT id, address, avg(-ln(chance)) AS oddness
FROM (SELECT id, address,
             (count(*) OVER (PARTITION BY a, b) + 1)
                 / (count(*) OVER (PARTITION BY a) + (SELECT count(*) + 1 FROM alphabet)) AS chance
      FROM steps)
GROUP BY id, address
