SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (SELECT 'api_subdivisions' AS table_name, id AS key_value, to_json(t) AS whole_row
      FROM api_subdivisions t
      UNION ALL SELECT 'api_addresses', id, to_json(t) FROM api_addresses t
      UNION ALL SELECT 'page_subdivisions', subdivision_id, to_json(t) FROM page_subdivisions t
      UNION ALL SELECT 'page_addresses', address_id, to_json(t) FROM page_addresses t
      UNION ALL SELECT 'sightings', seq::VARCHAR, to_json(t) FROM sightings t
      UNION ALL SELECT 'parcels', parcel_id::VARCHAR, to_json(t) FROM parcels t)
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
