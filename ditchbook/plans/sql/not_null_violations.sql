SELECT DISTINCT *, CASE WHEN member_id IS NOT NULL THEN 'address'
                        WHEN address IS NOT NULL THEN 'member_id'
                        ELSE 'member_id,address' END AS missing
FROM sightings WHERE member_id IS NULL OR address IS NULL
