-- uses: recent_records, trailing_history
WITH zones AS (
    SELECT zone_id, date_trunc('hour', max(ts)) + INTERVAL 1 HOUR AS forecast_ts, count(*) AS n_records
    FROM recent_records
    GROUP BY zone_id
), usable AS (
    SELECT zone_id, list(total_load_actual ORDER BY ts DESC) AS loads, max(ts) + INTERVAL 1 HOUR AS t
    FROM trailing_history
    GROUP BY zone_id
    HAVING count(*) >= 168
)
SELECT zones.*,
    CASE WHEN n_records <= 168 THEN 'short_history' WHEN t IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
    loads[1] AS load_lag1, loads[24] AS load_lag24, loads[168] AS load_lag168,
    list_avg(loads[:24]) AS load_ma24, list_avg(loads[:168]) AS load_ma168, (isodow(t) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(t) / 24) AS hour_sin, cos(2 * pi() * hour(t) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(t) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(t) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(t) / 12) AS month_sin, cos(2 * pi() * month(t) / 12) AS month_cos
FROM zones LEFT JOIN usable USING (zone_id)
