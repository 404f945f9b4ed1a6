-- The first observation of every zone, city and time, unfilled, as the weather intake stream keeps it.
-- uses: weather_cells
WITH wide AS (
    PIVOT weather_cells ON measure IN ('temp_k', 'pressure', 'humidity', 'wind_speed', 'clouds_all')
    USING max(plausible) GROUP BY ingest_seq, zone_id, stripped_name, ts
)
SELECT zone_id, stripped_name AS city_name, ts, ingest_seq,
    round_even((temp_k - 273.15)::DECIMAL(38, 8), 2)::DOUBLE AS temp_c, pressure, humidity, wind_speed, clouds_all
FROM wide
WHERE ts IS NOT NULL AND stripped_name IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, stripped_name, ts)
