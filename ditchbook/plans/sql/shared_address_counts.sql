-- uses: address_holders
SELECT DISTINCT address, member_count FROM address_holders WHERE member_count > 1
