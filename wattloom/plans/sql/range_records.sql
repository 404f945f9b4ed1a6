-- uses: parsed_reads, stored_records
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS row_no, r.*
FROM parsed_reads q JOIN stored_records r ON r.zone_id = q.zone_id AND ts BETWEEN start_ts AND end_ts
WHERE store = 'records' AND route = 'range'
