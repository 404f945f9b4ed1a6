-- uses: energy_cells, weather_cells
WITH energy AS (
    SELECT zone_id, ingest_seq, list(reading ORDER BY measure) AS readings FROM energy_cells GROUP BY ALL
), weather AS (
    SELECT ingest_seq, list(reading ORDER BY measure) AS readings FROM weather_cells GROUP BY ALL
)
SELECT 'energy_feed' AS table_name, zone_id, count(*) AS n_rows, count(*) - count(DISTINCT readings) AS n_duplicates
FROM energy
GROUP BY zone_id
UNION ALL
SELECT 'weather_feed', zone_id, count(*),
    count(*) - count(DISTINCT (readings, city_name, wind_deg,
        weather_id, weather_main, weather_description, weather_icon))
FROM weather JOIN weather_feed USING (ingest_seq)
GROUP BY zone_id
