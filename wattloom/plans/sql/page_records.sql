-- uses: parsed_reads, stored_records
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS place FROM stored_records
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS row_no, r.* EXCLUDE (place)
FROM parsed_reads q JOIN numbered r ON r.zone_id = q.zone_id
WHERE store = 'records' AND route = 'list' AND page_size BETWEEN 1 AND 1000 AND skipped >= 0
    AND (start_date IS NULL) = (start_ts IS NULL) AND (end_date IS NULL) = (end_ts IS NULL)
    AND if(start_ts IS NULL OR end_ts IS NULL, place - skipped BETWEEN 1 AND page_size, ts BETWEEN start_ts AND end_ts)
