-- uses: roster_lines
SELECT request_key, member_id, address, seq, fetched_at FROM roster_lines
WHERE seq IN (SELECT last(seq ORDER BY fetched_at, seq) FROM decoded_schedules
              WHERE reason IS NULL GROUP BY request_key)
