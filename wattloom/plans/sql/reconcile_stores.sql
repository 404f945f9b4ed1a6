-- uses: stored_records, stored_documents
WITH spans AS (
    SELECT zone_id, min(record_id) AS earliest, max(record_id) AS latest FROM stored_documents GROUP BY ALL
), covered AS (
    SELECT zone_id, ts, [total_load_actual, price_actual, price_day_ahead] AS r
    FROM stored_records JOIN spans USING (zone_id)
    WHERE ts BETWEEN earliest AND latest
), keyed AS (
    SELECT zone_id, record_id AS ts, doc.ts IS DISTINCT FROM record_id AS moved,
        [round(if(isfinite(x), x, NULL)::DECIMAL(38, 8), 2)
            FOR x IN [demand.total_load_actual, demand.price_actual, demand.price_day_ahead]] AS d
    FROM stored_documents doc
)
SELECT zone_id, ts,
    CASE WHEN d IS NULL THEN 'only_record' WHEN r IS NULL THEN 'only_document' ELSE 'differs' END AS kind,
    [field FOR field IN [
        if(moved, 'ts', NULL),
        if(r[1] IS DISTINCT FROM d[1], 'total_load_actual', NULL),
        if(r[2] IS DISTINCT FROM d[2], 'price_actual', NULL),
        if(r[3] IS DISTINCT FROM d[3], 'price_day_ahead', NULL)
    ] IF field IS NOT NULL AND r IS NOT NULL AND d IS NOT NULL] AS differing
FROM covered FULL JOIN keyed USING (zone_id, ts)
WHERE moved OR r IS DISTINCT FROM d
