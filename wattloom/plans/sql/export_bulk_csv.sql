WITH facts AS (
    SELECT 'energy_demand' AS table_name, zone_id, ts,
        concat(total_load_actual, ',', price_actual, ',', price_day_ahead) AS rest
    FROM energy_demand
    UNION ALL
    SELECT 'energy_generation', zone_id, ts, concat(source_id, ',', generation_mw) FROM energy_generation
    UNION ALL
    SELECT 'weather_observations', zone_id, ts,
        concat(city_id, ',', temp_c, ',', pressure, ',', humidity, ',', wind_speed, ',', clouds_all)
    FROM weather_observations
)
SELECT table_name, concat(
    zone_id, ',', replace(strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
    '+00:00,', rest
) AS csv_line
FROM facts
