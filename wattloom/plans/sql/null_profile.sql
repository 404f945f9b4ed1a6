WITH cells AS (
    SELECT 'energy_feed' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM energy_feed)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_feed', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM weather_feed)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name,
        CASE cell[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(cell[1]) END AS column_type,
        count(cell[2]) FILTER (cell[1] <> 'DOUBLE' OR isfinite(try_cast(cell[2] AS DOUBLE))) AS n_present,
        count(*) - n_present AS n_missing
    FROM cells
    GROUP BY table_name, column_name, column_type
)
SELECT *, (sum(n_missing) OVER (PARTITION BY table_name))::BIGINT AS table_missing FROM counted
