-- uses: roster_lines
WITH pairs AS (
    SELECT seq, request_key, fetched_at,
           lag(seq) OVER (PARTITION BY request_key ORDER BY fetched_at, seq) AS previous_seq
    FROM decoded_schedules WHERE reason IS NULL QUALIFY previous_seq IS NOT NULL
), compared AS (
    SELECT * FROM (SELECT p.seq, member_id, address AS was
                   FROM pairs p JOIN roster_lines r ON r.seq = previous_seq)
    FULL JOIN (SELECT seq, member_id, address AS is_now FROM roster_lines) USING (seq, member_id)
)
SELECT pairs.*, count(is_now) AS member_count, count(is_now) FILTER (was IS NULL) AS joined_count,
       count(was) FILTER (is_now IS NULL) AS left_count,
       count(*) FILTER (was <> is_now) AS respelled_count
FROM pairs LEFT JOIN compared USING (seq) GROUP BY ALL
