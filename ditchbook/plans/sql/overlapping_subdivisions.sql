WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY subdivision_id) AS size
    FROM (SELECT DISTINCT subdivision_id, NORMALIZED(address) AS text FROM sightings
          WHERE subdivision_id IS NOT NULL AND address IS NOT NULL)
)
SELECT a.subdivision_id AS subdivision_a, b.subdivision_id AS subdivision_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed a JOIN listed b USING (text) WHERE a.subdivision_id < b.subdivision_id
GROUP BY a.subdivision_id, b.subdivision_id, a.size, b.size HAVING similarity >= 0.5
