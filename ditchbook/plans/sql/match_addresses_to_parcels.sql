-- uses: normalized_addresses, parcel_texts
SELECT id, a.address, count(DISTINCT p.parcel_id) AS parcel_count, min(p.parcel_id) AS parcel_id
FROM normalized_addresses a LEFT JOIN parcel_texts p ON text = normalized
GROUP BY id, a.address
