SELECT * FROM api_addresses
