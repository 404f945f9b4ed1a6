-- uses: parsed_reads, stored_documents
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts, record_id) AS row_no, d.*
FROM parsed_reads q JOIN stored_documents d ON d.zone_id = q.zone_id AND ts BETWEEN start_ts AND end_ts
WHERE store = 'documents' AND route = 'range'
