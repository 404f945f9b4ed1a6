-- uses: build_analysis_frame
SELECT ingest_seq, zone_id, ts, total_load_actual,
    lag(total_load_actual, 1) OVER series AS load_lag1,
    lag(total_load_actual, 24) OVER series AS load_lag24,
    lag(total_load_actual, 168) OVER series AS load_lag168,
    avg(total_load_actual) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS load_ma24,
    avg(total_load_actual) OVER (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS load_ma168,
    (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
    temp_c, if(ts < '2018-01-01', 'train', 'test') AS split_name
FROM build_analysis_frame
WINDOW series AS (PARTITION BY zone_id ORDER BY ts, ingest_seq)
QUALIFY load_lag168 IS NOT NULL AND temp_c IS NOT NULL
