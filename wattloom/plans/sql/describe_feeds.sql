-- uses: energy_cells, weather_cells
WITH cells AS (
    SELECT 'energy_feed' AS table_name, zone_id, measure, reading FROM energy_cells
    UNION ALL SELECT 'weather_feed', zone_id, measure, reading FROM weather_cells
), figures AS (
    SELECT table_name, zone_id, measure AS column_name, count(reading) AS n_values, favg(reading) AS mean_value,
        stddev_samp(reading) AS std_value, min(reading) AS min_value, quantile_cont(reading, 0.25) AS q1,
        quantile_cont(reading, 0.5) AS q2, quantile_cont(reading, 0.75) AS q3, max(reading) AS max_value
    FROM cells
    GROUP BY ALL
)
SELECT table_name, zone_id, column_name, n_values, round_even(COLUMNS('_value$|^q')::DECIMAL(38, 8), 2)::DOUBLE
FROM figures
