-- uses: weather_cells
WITH kept AS (
    SELECT *, epoch_us(ts) AS x, if(plausible IS NULL, NULL, {'x': x, 'y': plausible}) AS point
    FROM weather_cells
    WHERE ts IS NOT NULL AND stripped_name IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, stripped_name, ts)
), around AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM kept
    WINDOW series AS (PARTITION BY zone_id, stripped_name, measure ORDER BY x)
), wide AS (
    PIVOT around ON measure IN ('temp_k', 'pressure', 'humidity', 'wind_speed', 'clouds_all')
    USING max(coalesce(plausible, a['y'] + (b['y'] - a['y']) * (x - a['x']) / (b['x'] - a['x']), a['y'], b['y']))
    GROUP BY zone_id, stripped_name, ts
)
SELECT zone_id, stripped_name AS city_name, ts, round_even((temp_k - 273.15)::DECIMAL(38, 8), 2)::DOUBLE AS temp_c,
    pressure, humidity, wind_speed, clouds_all
FROM wide
