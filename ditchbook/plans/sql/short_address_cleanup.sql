SELECT *, length(address) < 3 AS deleted FROM api_addresses
