-- uses: stored_records
SELECT zone_id, ts, total_load_actual,
    if(count(*) OVER daily = 24, avg(total_load_actual) OVER daily, NULL) AS ma24,
    if(count(*) OVER weekly = 168, avg(total_load_actual) OVER weekly, NULL) AS ma168
FROM stored_records
WINDOW daily AS (PARTITION BY zone_id ORDER BY ts ROWS 23 PRECEDING),
    weekly AS (PARTITION BY zone_id ORDER BY ts ROWS 167 PRECEDING)
