-- uses: parsed_reads, stored_records
WITH asked AS (
    SELECT *, if(route = 'latest', (SELECT max(ts) FROM stored_records WHERE zone_id = q.zone_id), key_ts) AS wanted
    FROM parsed_reads q
    WHERE store = 'records' AND route IN ('record', 'latest')
)
SELECT request_id, q.zone_id,
    CASE WHEN route = 'record' AND key_ts IS NULL THEN 'invalid' WHEN ts IS NULL THEN 'not_found' ELSE 'ok' END
        AS status,
    r.* EXCLUDE (zone_id)
FROM asked q LEFT JOIN stored_records r ON r.zone_id = q.zone_id AND ts = wanted
