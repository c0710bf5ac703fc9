-- uses: page_markup
SELECT * FROM page_markup
WHERE page_type = 'schedule' AND 'Full schedule' IN list_transform(
    list_transform(regexp_extract_all(markup, '(?is)<h[1-6]\b.*?</h[1-6]>'), lambda h: RENDERED(h)),
    lambda heading: STRIPPED(heading))
