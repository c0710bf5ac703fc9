-- uses: assembled_parcels
SELECT * EXCLUDE (address) FROM assembled_parcels WHERE address IS NOT NULL
