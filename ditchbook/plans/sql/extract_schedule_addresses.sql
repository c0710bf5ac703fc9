-- uses: address_cells
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY c.position)::INT AS position,
       request_key AS subdivision_id, cell AS address,
       request_key || ':' || NORMALIZED(cell) AS address_id, fetched_at
FROM address_cells c JOIN schedule_pages USING (seq)
