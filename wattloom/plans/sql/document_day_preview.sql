-- uses: stored_documents
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY ts, record_id))::INT AS row_no, ts,
    if(demand IS NULL, NULL, {'total_load_actual': demand.total_load_actual}) AS demand
FROM stored_documents
WHERE ts BETWEEN '2018-06-01 00:00:00' AND '2018-06-01 23:00:00'
QUALIFY row_no <= 10
