SELECT 'catalog' AS endpoint, * FROM catalog_responses
UNION ALL SELECT 'schedule', * FROM schedule_responses
UNION ALL SELECT 'search', * FROM search_responses
