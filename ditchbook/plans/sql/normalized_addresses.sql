SELECT id, address, NORMALIZED(address) AS normalized FROM api_addresses
