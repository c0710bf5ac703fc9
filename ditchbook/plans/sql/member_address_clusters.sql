-- uses: complete_sightings
WITH RECURSIVE listings AS (
    SELECT DISTINCT member_id, NORMALIZED(address) AS text
    FROM (SELECT member_id, address FROM complete_sightings
          UNION SELECT id, address FROM api_addresses)
), links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM listings a JOIN listings b USING (text) WHERE regexp_matches(text, '^[0-9]..')
), reach AS (
    SELECT member_id, member_id AS reached FROM listings
    UNION SELECT member_id, other FROM reach JOIN links ON one = reached
)
SELECT member_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY member_id
