-- uses: complete_sightings
SELECT as_of, subdivision_id, count(*) AS member_count, count(DISTINCT address) AS address_count
FROM (SELECT * FROM complete_sightings
      JOIN (SELECT TIMESTAMPTZ '2024-02-07 00:00:00+00' + to_hours(168 * n) AS as_of
            FROM range(6) weeks(n)) ON observed_at <= as_of
      QUALIFY row_number() OVER (PARTITION BY as_of, member_id
                                 ORDER BY observed_at DESC, seq DESC) = 1)
GROUP BY as_of, subdivision_id
