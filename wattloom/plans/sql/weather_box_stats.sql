-- uses: weather_cells
WITH kept AS (
    SELECT zone_id, measure AS measure_name, reading AS raw, plausible AS bounded
    FROM weather_cells
    WHERE ts IS NOT NULL AND city_name IS NOT NULL AND measure IN ('pressure', 'wind_speed')
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, city_name, ts)
), staged AS (
    FROM kept UNPIVOT (x FOR stage IN (raw, bounded))
), boxes AS (
    SELECT zone_id, measure_name, stage, count(*) AS n_values, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM staged
    GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM staged JOIN boxes USING (zone_id, measure_name, stage)
)
SELECT zone_id, measure_name, stage, n_values, q1, q2, q3, least(q1, min(x) FILTER (inside)) AS low_whisker,
    greatest(q3, max(x) FILTER (inside)) AS high_whisker, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY zone_id, measure_name, stage, n_values, q1, q2, q3
