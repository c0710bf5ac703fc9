SELECT DISTINCT * FROM sightings WHERE member_id IS NOT NULL AND address IS NOT NULL
