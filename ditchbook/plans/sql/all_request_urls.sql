SELECT 'schedule' AS endpoint, seq,
       'https://utility.example/schedule/subdivision/' || request_key AS url
FROM schedule_responses
UNION ALL
SELECT 'search', seq,
       'https://utility.example/address/search/' || replace(url_encode(request_key), '%2F', '/')
FROM search_responses
