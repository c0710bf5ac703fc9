WITH found AS (
    SELECT 'api' AS route, date_trunc('week', UTC_CLOCK(first_seen_at)) AS monday FROM api_addresses
    UNION ALL SELECT 'page', date_trunc('week', UTC_CLOCK(first_seen_at)) FROM page_addresses
), calendar AS (
    SELECT route, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS)) AS monday
    FROM found GROUP BY route
)
SELECT route, monday::DATE AS week_start, count(found.route) AS new_count,
       sum(count(found.route)) OVER (PARTITION BY route ORDER BY monday)::BIGINT AS total_count
FROM calendar LEFT JOIN found USING (route, monday) GROUP BY route, monday
