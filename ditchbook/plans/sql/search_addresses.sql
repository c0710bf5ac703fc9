SELECT term, id AS member_id, subdivision_id, address
FROM (SELECT DISTINCT NORMALIZED(request_key) AS term FROM search_responses)
JOIN (SELECT *, NORMALIZED(address) AS text FROM api_addresses) ON left(term, 3) = left(text, 3)
WHERE length(term) >= 3 AND starts_with(text, term)
