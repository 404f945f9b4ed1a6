-- uses: hourly_load_grid
SELECT zone_id, ts, total_load_actual,
    lag(total_load_actual, 1) OVER series AS load_lag1,
    lag(total_load_actual, 24) OVER series AS load_lag24,
    lag(total_load_actual, 168) OVER series AS load_lag168,
    if(count(total_load_actual) OVER daily = 24, avg(total_load_actual) OVER daily, NULL) AS load_ma24,
    if(count(total_load_actual) OVER weekly = 168, avg(total_load_actual) OVER weekly, NULL) AS load_ma168,
    (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
    CASE WHEN load_ma168 IS NULL THEN 'incomplete' WHEN ts < '2018-01-01' THEN 'train' ELSE 'test' END AS split_name
FROM hourly_load_grid
WINDOW series AS (PARTITION BY zone_id ORDER BY ts),
    daily AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    weekly AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
