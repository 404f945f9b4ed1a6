-- uses: clean_demand, clean_generation, clean_weather
WITH offered AS (
    SELECT 'energy_demand' AS table_name, zone_id, ts, '' AS member, total_load_actual IS NOT NULL AS is_whole,
        [total_load_actual, price_actual, price_day_ahead] AS cells, [2, 2, 2] AS places, [1e8, 1e8, 1e8] AS limits
    FROM clean_demand
    UNION ALL
    SELECT 'energy_generation', zone_id, ts, source_name, source_name IN (SELECT source_name FROM generation_sources),
        [generation_mw], [2], [1e8]
    FROM clean_generation
    UNION ALL
    SELECT 'weather_observations', zone_id, ts, city_name, city_name IN (SELECT city_name FROM cities),
        [temp_c, pressure, humidity, wind_speed, clouds_all], [2, 2, 1, 2, 1], [1e4, 1e5, 1e4, 1e4, 1e4]
    FROM clean_weather
), rounded AS (
    SELECT *, if(place = 2, round(cell, 2), round(cell, 1)::DECIMAL(38, 2)) AS amount
    FROM (SELECT *, unnest(cells)::DECIMAL(38, 8) AS cell, unnest(places) AS place, unnest(limits) AS bound
        FROM offered)
), sound AS (
    SELECT table_name, zone_id, ts, sum(amount) AS total,
        bool_and(is_whole AND coalesce(abs(amount) < bound, true)) AS is_sound
    FROM rounded
    GROUP BY table_name, zone_id, ts, member
), checked AS (
    SELECT *, is_sound AND bool_or(is_sound AND table_name = 'energy_demand') OVER (PARTITION BY zone_id, ts) AS ok
    FROM sound
)
SELECT table_name, zone_id, count(*) FILTER (ok) AS n_rows, count(*) FILTER (NOT ok) AS n_rejected,
    min(ts) FILTER (ok) AS first_ts, max(ts) FILTER (ok) AS last_ts,
    (sum(total) FILTER (ok))::DECIMAL(38, 2) AS measure_sum
FROM checked
GROUP BY ALL
