WITH split AS (
    SELECT id, string_split(NORMALIZED(bare), ' ') AS words
    FROM (SELECT id, regexp_replace(address, '[.,]', '', 'g') AS bare FROM api_addresses)
), located AS (
    SELECT *, if(len(words) > 2
                 AND words[2] IN ('N', 'S', 'E', 'W', 'NORTH', 'SOUTH', 'EAST', 'WEST'), 3, 2)
              AS name_at
    FROM split WHERE len(words) > 1 AND regexp_full_match(words[1], '[0-9]+')
), typed AS (
    SELECT id, min(place) AS type_at, arg_min(short_form, place) AS streettype
    FROM (SELECT id, name_at, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM located)
    JOIN (VALUES ('ST', 'STREET'), ('AVE', 'AVENUE'), ('DR', 'DRIVE'), ('RD', 'ROAD'),
                 ('LN', 'LANE'), ('PL', 'PLACE'), ('CT', 'COURT'), ('CIR', 'CIRCLE'),
                 ('BLVD', 'BOULEVARD'), ('WAY', 'WAY')) t(short_form, long_form)
      ON word IN (short_form, long_form)
    WHERE place > name_at GROUP BY id
)
SELECT id, words[1] AS streetnumb, if(name_at = 3, left(words[2], 1), NULL) AS streetdir,
       nullif(array_to_string(words[name_at:coalesce(type_at - 1, len(words))], ' '), '')
           AS streetname,
       streettype, nullif(array_to_string(words[type_at + 1:], ' '), '') AS extra
FROM api_addresses LEFT JOIN located USING (id) LEFT JOIN typed USING (id)
