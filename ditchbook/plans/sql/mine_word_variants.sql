-- uses: complete_sightings
WITH spellings AS (
    SELECT DISTINCT member_id, string_split(NORMALIZED(address), ' ') AS words
    FROM complete_sightings
), compared AS (
    SELECT member_id, a.words AS one, b.words AS other,
           list_filter(range(1, len(a.words) + 1), lambda i: a.words[i] <> b.words[i]) AS differing
    FROM spellings a JOIN spellings b USING (member_id) WHERE len(a.words) = len(b.words)
)
SELECT one[differing[1]] AS word_a, other[differing[1]] AS word_b,
       count(DISTINCT member_id) AS member_count
FROM compared WHERE len(differing) = 1 AND differing[1] > 1 AND word_a < word_b
GROUP BY word_a, word_b HAVING member_count >= 2
