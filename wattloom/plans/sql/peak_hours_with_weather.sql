SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY total_load_actual DESC, d.ts))::INT AS peak_rank,
    make_timestamp(epoch_us(d.ts)) AS ts, total_load_actual,
    round(avg(temp_c)::DECIMAL(30, 9), 2)::DECIMAL(6, 2) AS avg_temp_c,
    round(avg(humidity)::DECIMAL(30, 9))::DECIMAL(5, 0) AS avg_humidity
FROM energy_demand d JOIN weather_observations USING (zone_id, ts)
GROUP BY zone_id, d.ts, total_load_actual
QUALIFY peak_rank <= 5
