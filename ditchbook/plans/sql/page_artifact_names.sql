SELECT seq, strftime(UTC_CLOCK(fetched_at), 'dom-error-%Y%m%d-%H%M%S-%fZ.html') AS artifact_name
FROM schedule_pages
