-- uses: decoded_catalogs, decoded_schedules, decoded_searches
SELECT seq, request_key, status, body, fetched_at, reason, table_name
FROM (SELECT *, 'rejected_catalogs' AS table_name FROM decoded_catalogs
      UNION ALL BY NAME SELECT *, 'rejected_schedules' AS table_name FROM decoded_schedules
      UNION ALL BY NAME SELECT *, 'rejected_searches' AS table_name FROM decoded_searches)
WHERE reason IS NOT NULL
