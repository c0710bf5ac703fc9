SELECT DISTINCT * FROM sightings
WHERE subdivision_id IS NOT NULL AND subdivision_id NOT IN (SELECT id FROM api_subdivisions)
