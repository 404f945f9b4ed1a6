-- The demand table with its times as UTC wall time.
SELECT zone_id, make_timestamp(epoch_us(ts)) AS ts, total_load_actual, price_actual, price_day_ahead
FROM energy_demand
