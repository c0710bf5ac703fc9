-- uses: page_markup
SELECT seq, position::INT AS position,
       replace(regexp_extract_all(element, '(?i)^[^>]*\svalue="([^"]*)"', 1)[1], '&amp;', '&')
           AS value,
       RENDERED(element) AS label
FROM (SELECT seq, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
      FROM (SELECT seq, regexp_extract_all(markup, '(?is)<mat-option\b.*?</mat-option>') AS elements
            FROM page_markup WHERE page_type = 'catalog'))
