-- uses: address_holders
SELECT * EXCLUDE (member_count, keeper_id) FROM address_holders
WHERE member_count = 1 OR id <> keeper_id
