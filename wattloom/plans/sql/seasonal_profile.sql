-- uses: stored_records
WITH slots AS (
    SELECT *, unnest(['hour', 'weekday', 'month']) AS cycle_name, unnest([hour(ts), isodow(ts) - 1, month(ts)]) AS slot
    FROM stored_records
)
SELECT zone_id, cycle_name, slot::INT AS slot, count(*) AS n_records, avg(total_load_actual) AS mean_load
FROM slots
GROUP BY ALL
