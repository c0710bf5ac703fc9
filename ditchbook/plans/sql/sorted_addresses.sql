SELECT * FROM api_addresses ORDER BY address, id
