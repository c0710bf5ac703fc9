-- uses: extract_subdivision_options
WITH options AS (SELECT *, NORMALIZED(name) AS text FROM extract_subdivision_options)
SELECT o.seq, o.district, o.position, o.id, o.name, p.position AS picked_position,
       p.id AS picked_id, p.name AS picked_name,
       (SELECT count(*) FROM page_addresses WHERE subdivision_id = o.id) AS suspect_count
FROM options o JOIN options p ON o.seq = p.seq AND contains(p.text, o.text)
QUALIFY p.position = min(p.position) OVER (PARTITION BY o.seq, o.position) AND p.id <> o.id
