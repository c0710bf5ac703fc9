-- uses: member_moves
WITH RECURSIVE successors AS (
    SELECT from_subdivision_id AS id, to_subdivision_id AS successor_id FROM member_moves
    WHERE 2 * member_count > (SELECT count(DISTINCT member_id) FROM member_steps
                              WHERE subdivision_id = from_subdivision_id)
    QUALIFY row_number() OVER (PARTITION BY from_subdivision_id
                               ORDER BY member_count DESC, to_subdivision_id) = 1
), walk AS (
    SELECT id, successor_id AS reached, [id] AS passed FROM successors
    UNION ALL
    SELECT w.id, s.successor_id, list_append(passed, reached)
    FROM walk w JOIN successors s ON s.id = reached WHERE NOT list_contains(passed, reached)
)
SELECT id AS subdivision_id, successor_id, reached AS final_id, len(passed)::INT AS hops
FROM successors
LEFT JOIN (SELECT * FROM walk WHERE reached NOT IN (SELECT id FROM successors)) USING (id)
