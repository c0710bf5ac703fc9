SELECT DISTINCT address AS term,
       'https://utility.example/address/search/' || replace(url_encode(address), '%2F', '/') AS url
FROM api_addresses WHERE length(address) >= 3
