WITH newest AS (
    FROM energy_demand QUALIFY ts = max(ts) OVER (PARTITION BY zone_id)
), outputs AS (
    SELECT zone_id, ts, sum(generation_mw) AS total FROM energy_generation GROUP BY ALL
), conditions AS (
    SELECT zone_id, ts, avg(temp_c)::DECIMAL(30, 9) AS mean, count(*) AS n FROM weather_observations GROUP BY ALL
)
SELECT zone_id, make_timestamp(epoch_us(ts)) AS ts, total_load_actual, price_actual,
    round(mean, 2)::DECIMAL(6, 2) AS avg_temp_c,
    round(total)::DECIMAL(20, 0) AS total_generation_mw,
    round(total * coalesce(n, 1))::DECIMAL(20, 0) AS legacy_generation_mw
FROM newest LEFT JOIN outputs USING (zone_id, ts) LEFT JOIN conditions USING (zone_id, ts)
