-- uses: energy_cells
WITH hourly AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, count(reading) AS n, avg(reading) AS y
    FROM energy_cells
    WHERE measure = 'total_load_actual' AND ts IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hourly GROUP BY zone_id
), grid AS (
    SELECT *, epoch(ts) AS x, if(y IS NULL, NULL, {'x': x, 'y': y}) AS point
    FROM calendar LEFT JOIN hourly USING (zone_id, ts)
), around AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM grid
    WINDOW series AS (PARTITION BY zone_id ORDER BY x)
)
SELECT zone_id, ts, coalesce(n, 0) AS n_readings,
    coalesce(y, a.y + (b.y - a.y) * (x - a.x) / (b.x - a.x), a.y, b.y) AS total_load_actual
FROM around
