-- uses: folded_sightings
SELECT address, count(*) AS member_count, min(id) AS keeper_id
FROM folded_sightings GROUP BY address HAVING member_count > 1
