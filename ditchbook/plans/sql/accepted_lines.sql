-- uses: usable_lines, upsert_subdivisions
SELECT * FROM usable_lines
WHERE subdivision_id IS NULL OR subdivision_id IN (SELECT id FROM upsert_subdivisions)
