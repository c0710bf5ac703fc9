SELECT id, address, STRIPPED(address) AS stripped FROM api_addresses
