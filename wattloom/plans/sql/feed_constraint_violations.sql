-- uses: energy_cells, weather_cells
WITH energy AS (
    SELECT ingest_seq, zone_id, ts, bool_or(measure = 'total_load_actual' AND reading IS NULL) AS lacks_load,
        bool_or(abs(round(reading, 2)) >= 1e8) AS overflows
    FROM energy_cells
    GROUP BY ALL
), weather AS (
    SELECT ingest_seq, zone_id, ts, stripped_name AS city,
        bool_or(CASE measure
            WHEN 'temp_k' THEN abs(round(reading - 273.15, 2)) >= 1e4
            WHEN 'pressure' THEN abs(round(reading, 2)) >= 1e5
            WHEN 'wind_speed' THEN abs(round(reading, 2)) >= 1e4
            ELSE abs(round(reading, 1)) >= 1e4
        END) AS overflows
    FROM weather_cells
    GROUP BY ALL
), e AS (
    FROM energy WHERE ts IS NOT NULL
), w AS (
    FROM weather WHERE ts IS NOT NULL AND city IS NOT NULL
)
SELECT 'energy_feed' AS table_name, 'bad_time' AS rule_name, count(*) AS n_violations FROM energy WHERE ts IS NULL
UNION ALL SELECT 'energy_feed', 'duplicate_key', count(*) - count(DISTINCT (zone_id, ts)) FROM e
UNION ALL SELECT 'energy_feed', 'missing_load', count(*) FROM e WHERE lacks_load
UNION ALL SELECT 'energy_feed', 'overflow', count(*) FROM e WHERE overflows
UNION ALL SELECT 'weather_feed', 'bad_time', count(*) FROM weather WHERE ts IS NULL
UNION ALL SELECT 'weather_feed', 'missing_city', count(*) FROM weather WHERE ts IS NOT NULL AND city IS NULL
UNION ALL SELECT 'weather_feed', 'duplicate_key', count(*) - count(DISTINCT (zone_id, city, ts)) FROM w
UNION ALL SELECT 'weather_feed', 'name_too_long', count(*) FROM w WHERE length(city) > 50
UNION ALL SELECT 'weather_feed', 'unknown_city', count(*) FROM w ANTI JOIN cities ON city = city_name
UNION ALL SELECT 'weather_feed', 'no_parent', count(*) FROM w ANTI JOIN e USING (zone_id, ts)
UNION ALL SELECT 'weather_feed', 'overflow', count(*) FROM w WHERE overflows
