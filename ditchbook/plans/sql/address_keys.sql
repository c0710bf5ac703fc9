SELECT id, address, subdivision_id || ':' || NORMALIZED(address) AS address_id FROM api_addresses
