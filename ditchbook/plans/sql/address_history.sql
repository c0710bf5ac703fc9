-- uses: complete_sightings
WITH visits AS (
    SELECT * FROM complete_sightings
    QUALIFY seq = max(seq) OVER (PARTITION BY member_id, observed_at)
), versions AS (
    SELECT member_id, subdivision_id, address, min(observed_at) AS valid_from,
           max(observed_at) AS last_seen_at
    FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY observed_at)
                    - row_number() OVER (PARTITION BY member_id, subdivision_id, address
                                         ORDER BY observed_at) AS island
          FROM visits)
    GROUP BY member_id, subdivision_id, address, island
)
SELECT member_id, row_number() OVER in_order::INT AS version, subdivision_id, address, valid_from,
       last_seen_at, lead(valid_from) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from)
