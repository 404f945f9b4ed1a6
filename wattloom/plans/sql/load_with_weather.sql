-- The first load of every zone and time with the mean weather then, as the matching stream keeps it.
-- uses: energy_cells, first_observations
WITH loads AS (
    FROM energy_cells
    WHERE measure = 'total_load_actual' AND ts IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, ts)
)
SELECT zone_id, ts, reading AS total_load_actual, count(city_name) AS n_cities, avg(temp_c) AS avg_temp_c,
    avg(humidity) AS avg_humidity
FROM loads LEFT JOIN first_observations USING (zone_id, ts)
GROUP BY ALL
