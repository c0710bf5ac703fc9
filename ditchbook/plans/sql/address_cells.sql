-- uses: schedule_cells
SELECT * FROM (SELECT * REPLACE (STRIPPED(cell) AS cell) FROM schedule_cells)
WHERE cell NOT IN ('', 'Ditch')
