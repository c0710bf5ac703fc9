-- uses: extract_schedule_addresses, listed_subdivisions
SELECT a.*, name AS subdivision_name
FROM extract_schedule_addresses a JOIN listed_subdivisions ON id = subdivision_id
