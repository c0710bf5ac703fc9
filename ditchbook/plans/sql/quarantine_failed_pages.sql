-- uses: readable_pages
SELECT if(page_type = 'catalog', 'no_options', 'no_schedule') AS reason, seq, request_key, html,
       strftime(UTC_CLOCK(fetched_at), 'dom-error-%Y%m%d-%H%M%S-%fZ.html') AS artifact_name
FROM page_markup
WHERE if(page_type = 'catalog', NOT regexp_matches(markup, '(?i)<mat-option\b[^>]*>'),
         seq NOT IN (SELECT seq FROM readable_pages))
