SELECT id, name, 'https://utility.example/schedule/subdivision/' || id AS url
FROM api_subdivisions
WHERE coalesce(last_scraped_at < TIMESTAMPTZ '2024-01-24 00:00:00+00', true)
