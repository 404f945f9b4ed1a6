-- uses: energy_cells, zone_weather
WITH cells AS (
    SELECT ingest_seq, zone_id, ts, measure, reading,
        row_number() OVER (PARTITION BY zone_id, measure ORDER BY ts, ingest_seq) AS x
    FROM energy_cells
    WHERE ts IS NOT NULL
    UNION ALL
    SELECT ingest_seq, zone_id, ts, measure, reading, epoch_us(ts)
    FROM (
        FROM (SELECT DISTINCT ingest_seq, zone_id, ts FROM energy_cells WHERE ts IS NOT NULL)
        LEFT JOIN zone_weather USING (zone_id, ts)
    ) UNPIVOT INCLUDE NULLS (reading FOR measure IN (temp_c, pressure, humidity, wind_speed, clouds_all))
), around AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM (SELECT *, if(reading IS NULL, NULL, {'x': x, 'y': reading}) AS point FROM cells)
    WINDOW series AS (PARTITION BY zone_id, measure ORDER BY ts, ingest_seq)
), filled AS (
    SELECT *, coalesce(reading, a.y + (b.y - a.y) * (x - a.x) / nullif(b.x - a.x, 0), a.y, b.y) AS y FROM around
)
PIVOT filled ON measure IN (
    'total_load_actual', 'price_actual', 'price_day_ahead', 'generation_biomass',
    'generation_fossil_brown_coal_lignite', 'generation_fossil_gas', 'generation_fossil_hard_coal',
    'generation_fossil_oil', 'generation_hydro_pumped_storage_consumption', 'generation_hydro_run_of_river',
    'generation_hydro_water_reservoir', 'generation_nuclear', 'generation_other', 'generation_other_renewable',
    'generation_solar', 'generation_waste', 'generation_wind_onshore',
    'temp_c', 'pressure', 'humidity', 'wind_speed', 'clouds_all')
USING max(y) GROUP BY ingest_seq, zone_id, ts
