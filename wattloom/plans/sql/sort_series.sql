-- uses: energy_cells
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY ts, ingest_seq) AS row_no, ts, ingest_seq,
    reading AS total_load_actual
FROM energy_cells
WHERE measure = 'total_load_actual' AND ts IS NOT NULL
