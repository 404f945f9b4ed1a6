-- Temperature with load, and solar and wind output with price, for every stored record that has both.
SELECT 'load_temp' AS pair_name, zone_id, avg(temp_c) AS x, total_load_actual::DOUBLE AS y
FROM energy_demand JOIN weather_observations USING (zone_id, ts)
GROUP BY zone_id, ts, y
HAVING x IS NOT NULL
UNION ALL
SELECT 'renewables_price', zone_id, sum(generation_mw), price_actual
FROM energy_demand JOIN energy_generation USING (zone_id, ts) JOIN generation_sources USING (source_id)
WHERE source_name IN ('solar', 'wind_onshore') AND price_actual IS NOT NULL
GROUP BY zone_id, ts, price_actual
HAVING count(generation_mw) = 2
