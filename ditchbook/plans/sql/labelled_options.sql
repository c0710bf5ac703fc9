-- uses: dropdown_options
SELECT * FROM (SELECT * REPLACE (STRIPPED(label) AS label) FROM dropdown_options) WHERE label <> ''
