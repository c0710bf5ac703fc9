WITH visits AS (
    SELECT member_id, observed_at, last(subdivision_id ORDER BY seq) AS subdivision_id
    FROM sightings WHERE member_id IS NOT NULL AND subdivision_id IS NOT NULL
    GROUP BY member_id, observed_at
)
SELECT *, lag(subdivision_id) OVER (PARTITION BY member_id ORDER BY observed_at) AS came_from
FROM visits
