-- uses: stored_documents
SELECT * FROM stored_documents
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC NULLS LAST, record_id DESC) = 1
