-- uses: decoded_schedules
SELECT seq, request_key, subdivision_id FROM decoded_schedules WHERE items IS NOT NULL
