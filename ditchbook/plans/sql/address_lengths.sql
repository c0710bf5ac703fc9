SELECT id, address, length(address)::INT AS length FROM api_addresses
