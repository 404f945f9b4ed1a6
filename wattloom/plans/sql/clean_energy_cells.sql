-- The first delivery of every zone, time and measure, gaps filled in elapsed time.
-- uses: energy_cells
WITH kept AS (
    SELECT *, epoch_us(ts) AS x, if(reading IS NULL, NULL, {'x': x, 'y': reading}) AS point
    FROM energy_cells
    WHERE ts IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, ts)
), around AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM kept
    WINDOW series AS (PARTITION BY zone_id, measure ORDER BY x)
)
SELECT zone_id, ts, measure, coalesce(reading, a.y + (b.y - a.y) * (x - a.x) / (b.x - a.x), a.y, b.y) AS reading
FROM around
