-- uses: clean_demand, clean_generation, clean_weather
WITH outputs AS (
    SELECT zone_id, ts, list({'key': source_name, 'value': generation_mw} ORDER BY source_name) AS generation
    FROM clean_generation
    GROUP BY ALL
), observations AS (
    SELECT zone_id, ts,
        list(struct_pack(city := city_name, temp_c, pressure, humidity, wind_speed, clouds_all) ORDER BY city_name)
            AS seen
    FROM clean_weather
    GROUP BY ALL
)
SELECT zone_id, ts AS record_id, ts, struct_pack(total_load_actual, price_actual, price_day_ahead) AS demand,
    generation, coalesce(seen, []) AS weather
FROM clean_demand JOIN outputs USING (zone_id, ts) LEFT JOIN observations USING (zone_id, ts)
