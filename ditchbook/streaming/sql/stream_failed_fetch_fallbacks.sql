-- uses: decoded_schedules, readable_pages
SELECT r.seq AS response_seq, r.request_key, r.fetched_at AS failed_at, p.seq AS page_seq,
       p.fetched_at AS captured_at
FROM decoded_schedules r
LEFT JOIN readable_pages p ON p.request_key = r.request_key
     AND abs(epoch_us(p.fetched_at) - epoch_us(r.fetched_at)) <= 86400000000
WHERE failed
