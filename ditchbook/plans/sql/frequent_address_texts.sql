SELECT NORMALIZED(s.address) AS address, count(*) AS count_estimate
FROM sightings s WHERE s.address IS NOT NULL
GROUP BY 1 HAVING 1000 * count(*) >= (SELECT count(address) FROM sightings)
