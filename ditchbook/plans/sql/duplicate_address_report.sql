-- uses: members_sharing_address
SELECT * FROM members_sharing_address ORDER BY address, id
