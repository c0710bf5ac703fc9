-- uses: normalized_addresses, parcel_texts
WITH numbered AS (
    SELECT id, parcel_id, try_cast(split_part(text, ' ', 1) AS BIGINT) AS number,
           regexp_extract(text, ' (.*)', 1) AS street
    FROM (SELECT id, normalized AS text FROM normalized_addresses
          UNION ALL BY NAME SELECT parcel_id, text FROM parcel_texts)
    WHERE regexp_matches(text, '^[0-9]{1,9} .')
)
SELECT m.id, street, m.number AS house_number, p.parcel_id, p.number AS parcel_number,
       abs(m.number - p.number) AS gap
FROM numbered m JOIN numbered p USING (street)
WHERE m.id IS NOT NULL AND p.parcel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY gap, p.number, p.parcel_id) = 1
