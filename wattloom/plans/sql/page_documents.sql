-- uses: parsed_reads, stored_documents
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts NULLS FIRST, record_id) AS place FROM stored_documents
)
SELECT request_id, place - skipped AS row_no, d.* EXCLUDE (place)
FROM parsed_reads q JOIN numbered d ON d.zone_id = q.zone_id AND place - skipped BETWEEN 1 AND page_size
WHERE store = 'documents' AND route = 'list' AND page_size BETWEEN 1 AND 1000 AND skipped >= 0
