-- Pages without comments, scripts and styles, with ">" in attributes escaped and <br> as "&br;".
-- The statements built on this hold for pages whose elements are closed and whose tables are flat.
WITH captured AS (
    SELECT 'catalog' AS page_type, * FROM catalog_pages
    UNION ALL SELECT 'schedule', * FROM schedule_pages
), shown AS (
    SELECT *, regexp_replace(coalesce(html, ''),
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)', '', 'g') AS shown
    FROM captured
)
SELECT * EXCLUDE (shown),
       regexp_replace(regexp_replace(shown, '(="[^">]*)>([^"]*")', '\1&gt;\2', 'g'),
                      '(?i)<br\s*/?>', '&br;', 'g') AS markup
FROM shown
