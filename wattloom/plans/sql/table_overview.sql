-- uses: readable_times
WITH sizes(table_name, n_rows, n_columns, earliest, latest) AS (
    SELECT 'energy_feed', count(*), (SELECT count(*) FROM (DESCRIBE energy_feed)), epoch_us(min(ts)), epoch_us(max(ts))
    FROM energy_feed LEFT JOIN readable_times ON time_iso = time_text
    UNION ALL
    SELECT 'weather_feed', count(*), (SELECT count(*) FROM (DESCRIBE weather_feed)),
        epoch_us(min(ts)), epoch_us(max(ts))
    FROM weather_feed LEFT JOIN readable_times ON dt_iso = time_text
    UNION ALL
    SELECT 'cities', count(*), (SELECT count(*) FROM (DESCRIBE cities)), NULL, NULL FROM cities
    UNION ALL
    SELECT 'generation_sources', count(*), (SELECT count(*) FROM (DESCRIBE generation_sources)), NULL, NULL
    FROM generation_sources
    UNION ALL
    SELECT 'energy_demand', count(*), (SELECT count(*) FROM (DESCRIBE energy_demand)),
        epoch_us(min(ts)), epoch_us(max(ts))
    FROM energy_demand
    UNION ALL
    SELECT 'energy_generation', count(*), (SELECT count(*) FROM (DESCRIBE energy_generation)),
        epoch_us(min(ts)), epoch_us(max(ts))
    FROM energy_generation
    UNION ALL
    SELECT 'weather_observations', count(*), (SELECT count(*) FROM (DESCRIBE weather_observations)),
        epoch_us(min(ts)), epoch_us(max(ts))
    FROM weather_observations
    UNION ALL
    SELECT 'hourly_records', count(*), (SELECT count(*) FROM (DESCRIBE hourly_records)),
        epoch_us(min(ts)), epoch_us(max(ts))
    FROM hourly_records
)
SELECT table_name, n_rows, n_columns::INT AS n_columns, make_timestamp(earliest) AS first_ts,
    make_timestamp(latest) AS last_ts
FROM sizes
