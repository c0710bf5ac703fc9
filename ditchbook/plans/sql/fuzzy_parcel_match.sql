-- uses: normalized_addresses, parcel_texts
SELECT id, a.address, parcel_id, text AS parcel_address, EDITS(normalized, text)::INT AS distance
FROM normalized_addresses a
JOIN parcel_texts ON split_part(normalized, ' ', 1) = split_part(text, ' ', 1)
WHERE regexp_matches(normalized, '^[0-9]') AND normalized NOT IN (SELECT text FROM parcel_texts)
  AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, parcel_id, text) = 1
