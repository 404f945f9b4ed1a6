-- uses: stored_documents
SELECT zone_id, record_id, generate_subscripts(weather, 1)::INT AS element_no, ts, unnest(weather, recursive := true)
FROM stored_documents
