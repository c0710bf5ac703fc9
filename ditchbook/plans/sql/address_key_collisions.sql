-- uses: address_keys
SELECT address_id, count(*) AS member_count, count(DISTINCT address) AS spelling_count,
       min(id) AS keeper_id
FROM address_keys WHERE address_id IS NOT NULL GROUP BY address_id HAVING member_count > 1
