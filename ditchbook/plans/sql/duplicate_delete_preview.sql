-- uses: address_holders
SELECT id, subdivision_id, address, if(member_count > 1, 'duplicate', 'unique') AS reason,
       if(member_count > 1, h.keeper_id, NULL) AS keeper_id
FROM address_holders h WHERE member_count = 1 OR id <> h.keeper_id
