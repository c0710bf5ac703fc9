-- uses: address_holders
SELECT DISTINCT address, keeper_id FROM address_holders WHERE member_count > 1
