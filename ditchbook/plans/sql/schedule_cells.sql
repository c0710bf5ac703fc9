-- uses: readable_pages
WITH found AS (
    SELECT seq, list_filter(regexp_extract_all(markup, '(?is)<table\b.*?</table>'),
                            lambda t: contains(lower(RENDERED(t)), 'address'))[1] AS schedule
    FROM readable_pages
), bodies AS (
    SELECT seq, regexp_extract_all(
        regexp_replace(schedule, '(?is)<thead\b.*?</thead>|<tfoot\b.*?</tfoot>', '', 'g'),
        '(?is)<tr\b.*?</tr>') AS body_rows
    FROM found
)
SELECT seq, position::INT AS position, RENDERED(td) AS cell
FROM (SELECT seq, generate_subscripts(body_rows, 1) AS position,
             regexp_extract_all(unnest(body_rows), '(?is)<td\b.*?</td>')[1] AS td
      FROM bodies)
