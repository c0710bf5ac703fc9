-- uses: assembled_parcels
SELECT parcel_id, address FROM assembled_parcels WHERE address IS NOT NULL
