SELECT seq, request_key, fetched_at - INTERVAL 168 HOURS AS cutoff FROM schedule_responses
