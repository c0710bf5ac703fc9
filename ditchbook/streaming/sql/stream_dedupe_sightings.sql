-- uses: complete_sightings
SELECT DISTINCT * EXCLUDE (seq) FROM complete_sightings
