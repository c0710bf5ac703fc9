-- uses: refresh_from_json
SELECT address, count(*) FILTER (NOT is_after) AS members_before,
       count(*) FILTER (is_after) AS members_after,
       CASE WHEN members_before < 2 THEN 'new' WHEN members_after < 2 THEN 'resolved'
            ELSE 'continuing' END AS state,
       min(id) FILTER (is_after) AS keeper_id
FROM (SELECT id, address, false AS is_after FROM api_addresses
      UNION ALL SELECT id, value, true FROM refresh_from_json WHERE entity = 'address')
GROUP BY address HAVING members_before > 1 OR members_after > 1
