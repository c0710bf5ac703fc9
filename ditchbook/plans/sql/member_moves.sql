-- uses: member_steps
SELECT came_from AS from_subdivision_id, subdivision_id AS to_subdivision_id,
       count(*) AS move_count, count(DISTINCT member_id) AS member_count,
       min(observed_at) AS first_moved_at, max(observed_at) AS last_moved_at
FROM member_steps WHERE came_from <> subdivision_id GROUP BY came_from, subdivision_id
