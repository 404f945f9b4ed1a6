-- The stored hours on which a saved model is replayed: those with a week before them, and records in the last two.
-- uses: stored_records
WITH hourly AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, avg(total_load_actual) AS total_load_actual
    FROM stored_records
    GROUP BY ALL
)
SELECT *, lag(total_load_actual) OVER series AS load_lag1
FROM hourly
WINDOW series AS (PARTITION BY zone_id ORDER BY ts)
QUALIFY lag(ts) OVER series = ts - INTERVAL 1 HOUR AND min(ts) OVER series <= ts - INTERVAL 168 HOUR
