-- uses: usable_lines
SELECT * FROM usable_lines
QUALIFY row_number() OVER (PARTITION BY seq, member_id ORDER BY position DESC) = 1
