-- uses: read_schedule_json
SELECT * FROM read_schedule_json
WHERE seq IN (SELECT seq FROM decoded_schedules WHERE reason IS NULL)
