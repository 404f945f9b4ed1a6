-- uses: readable_times
SELECT zone_id, city_name, count(*) AS n_rows, count(DISTINCT ts) AS n_times,
    (SELECT count(*) FROM energy_feed JOIN readable_times ON time_iso = time_text WHERE zone_id = w.zone_id)
        AS n_energy_rows
FROM weather_feed w JOIN readable_times ON dt_iso = time_text
WHERE city_name IS NOT NULL
GROUP BY zone_id, city_name
