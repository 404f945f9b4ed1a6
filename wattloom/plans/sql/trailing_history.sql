-- uses: recent_records
WITH hourly AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, count(*) AS n, avg(total_load_actual) AS y
    FROM (FROM recent_records QUALIFY count(*) OVER (PARTITION BY zone_id) > 168)
    GROUP BY ALL
), calendar AS (
    SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hourly GROUP BY zone_id
)
SELECT zone_id, ts, coalesce(n, 0) AS n_records, fill(y) OVER (PARTITION BY zone_id ORDER BY ts) AS total_load_actual
FROM calendar LEFT JOIN hourly USING (zone_id, ts)
