-- uses: parsed_reads, stored_documents, latest_document
WITH asked AS (
    SELECT q.*, if(route = 'latest', record_id, key_ts) AS wanted,
        route = 'latest' OR key_ts IS NOT NULL OR record_key SIMILAR TO '[0-9a-fA-F]{24}' AS well_formed
    FROM parsed_reads q LEFT JOIN latest_document USING (zone_id)
    WHERE store = 'documents' AND route IN ('record', 'latest')
)
SELECT request_id, q.zone_id,
    CASE WHEN well_formed IS NOT true THEN 'invalid' WHEN record_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
    d.* EXCLUDE (zone_id)
FROM asked q LEFT JOIN stored_documents d ON d.zone_id = q.zone_id AND record_id = wanted
