-- uses: complete_sightings
SELECT INSTANT(midnight) AS window_start, subdivision_id, count(*) AS sighting_count,
       count(DISTINCT member_id) AS member_count
FROM (SELECT *, UTC_CLOCK(observed_at)::DATE - to_days(unnest(range(7))::INT) AS midnight
      FROM complete_sightings)
GROUP BY midnight, subdivision_id
