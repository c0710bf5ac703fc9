-- uses: usable_lines
SELECT member_id AS id, last(subdivision_id ORDER BY fetched_at, seq, position) AS subdivision_id,
       last(address ORDER BY fetched_at, seq, position) AS address,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM usable_lines GROUP BY member_id
