-- uses: labelled_options
SELECT *, coalesce(value, label) AS id FROM labelled_options
