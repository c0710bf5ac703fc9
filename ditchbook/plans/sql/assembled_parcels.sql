SELECT * EXCLUDE (parts), if(list_count(parts) = 4, array_to_string(parts, ' '), NULL) AS address
FROM (SELECT *, [streetnumb, streetdir, streetname, streettype] AS parts FROM parcels)
