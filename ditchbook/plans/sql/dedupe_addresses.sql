-- uses: address_holders
SELECT * EXCLUDE (member_count, keeper_id) FROM address_holders WHERE id = keeper_id
