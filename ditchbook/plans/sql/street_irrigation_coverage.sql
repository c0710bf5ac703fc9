-- uses: normalized_addresses, parcel_texts
SELECT street, count(DISTINCT parcel_id) AS parcel_count,
       count(DISTINCT parcel_id) FILTER (irrigated) AS irrigated_count,
       irrigated_count / parcel_count AS irrigated_share
FROM (SELECT parcel_id, NORMALIZED(raw_street) AS street,
             text IN (SELECT normalized FROM normalized_addresses) AS irrigated
      FROM (SELECT *, concat_ws(' ', streetdir, streetname, streettype) AS raw_street
            FROM parcel_texts))
WHERE street <> '' GROUP BY street
