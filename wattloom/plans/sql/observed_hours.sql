-- The hours that have readings, as the hourly load stream keeps them.
-- uses: hourly_load_grid
SELECT zone_id, ts, n_readings, total_load_actual AS mean_load FROM hourly_load_grid WHERE n_readings > 0
