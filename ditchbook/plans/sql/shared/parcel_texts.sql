-- uses: assembled_parcels
SELECT *, NORMALIZED(address) AS text FROM assembled_parcels WHERE text <> ''
