-- uses: complete_sightings
WITH RECURSIVE texts AS (
    SELECT NORMALIZED(address) AS text, count(*) AS seen FROM complete_sightings
    WHERE regexp_matches(text, '^[0-9]') GROUP BY text
), links AS MATERIALIZED (
    SELECT a.text AS one, b.text AS other
    FROM texts a JOIN texts b ON split_part(a.text, ' ', 1) = split_part(b.text, ' ', 1)
    WHERE a.text <> b.text AND EDITS(a.text, b.text) = 1
), reach AS (
    SELECT text AS address, seen AS sighting_count, text AS reached FROM texts
    UNION SELECT address, sighting_count, other FROM reach JOIN links ON one = reached
)
SELECT address, sighting_count, count(*) AS cluster_size,
       first(text ORDER BY seen DESC, text) AS standard_address
FROM reach JOIN texts ON text = reached GROUP BY address, sighting_count
