-- uses: weather_cells
WITH kept AS (
    FROM weather_cells
    WHERE ts IS NOT NULL AND city_name IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, city_name, ts)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id, city_name, measure ORDER BY ts) AS x,
        if(plausible IS NULL, NULL, {'x': x, 'y': plausible}) AS point
    FROM kept
), around AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM numbered
    WINDOW series AS (PARTITION BY zone_id, city_name, measure ORDER BY x)
), filled AS (
    SELECT *, coalesce(plausible, a.y + (b.y - a.y) * (x - a.x) / (b.x - a.x), a.y, b.y) AS y FROM around
)
SELECT zone_id, ts, count(DISTINCT city_name) AS n_cities,
    avg(y) FILTER (measure = 'temp_k') - 273.15 AS temp_c,
    avg(y) FILTER (measure = 'pressure') AS pressure,
    avg(y) FILTER (measure = 'humidity') AS humidity,
    avg(y) FILTER (measure = 'wind_speed') AS wind_speed,
    avg(y) FILTER (measure = 'clouds_all') AS clouds_all
FROM filled
GROUP BY zone_id, ts
