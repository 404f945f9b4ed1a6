-- uses: energy_cells, stored_records
WITH offered AS (
    SELECT *, try_cast(round(try_cast(reading AS DECIMAL(38, 8)), 2) AS DECIMAL(10, 2)) AS amount FROM energy_cells
), supplied AS (
    PIVOT (FROM offered WHERE ts IS NOT NULL AND amount IS NOT NULL)
    ON measure IN ('total_load_actual', 'price_actual', 'price_day_ahead')
    USING arg_max(amount, ingest_seq) GROUP BY zone_id, ts
), merged AS (
    SELECT zone_id, ts,
        coalesce(s.total_load_actual, r.total_load_actual) AS total_load_actual,
        coalesce(s.price_actual, r.price_actual) AS price_actual,
        coalesce(s.price_day_ahead, r.price_day_ahead) AS price_day_ahead,
        [r.total_load_actual, r.price_actual, r.price_day_ahead] AS held
    FROM stored_records r FULL JOIN supplied s USING (zone_id, ts)
)
SELECT * EXCLUDE (held),
    CASE
        WHEN held[1] IS NULL THEN 'inserted'
        WHEN held IS DISTINCT FROM [total_load_actual, price_actual, price_day_ahead] THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM merged
WHERE total_load_actual IS NOT NULL
