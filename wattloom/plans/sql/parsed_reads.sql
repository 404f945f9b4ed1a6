-- Each read request once, with its times parsed and its paging defaults filled in.
-- uses: readable_times
SELECT DISTINCT r.*, k.ts AS key_ts, s.ts AS start_ts, e.ts AS end_ts,
    coalesce(page_limit, 100)::BIGINT AS page_size, coalesce(page_skip, 0)::BIGINT AS skipped
FROM read_requests r
LEFT JOIN readable_times k ON record_key = k.time_text
LEFT JOIN readable_times s ON start_date = s.time_text
LEFT JOIN readable_times e ON end_date = e.time_text
