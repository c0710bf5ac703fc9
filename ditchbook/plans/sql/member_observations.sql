-- uses: usable_lines
SELECT seq, position, subdivision_id, member_id AS id, address,
       fetched_at AS first_seen_at, fetched_at AS last_seen_at
FROM usable_lines
