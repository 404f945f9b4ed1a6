-- uses: stored_records
SELECT zone_id, ts, total_load_actual, lag(total_load_actual, 24) OVER (PARTITION BY zone_id ORDER BY ts) AS load_lag24
FROM stored_records
QUALIFY load_lag24 IS NOT NULL
