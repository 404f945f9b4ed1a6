-- uses: clean_energy_cells
PIVOT clean_energy_cells ON measure IN ('total_load_actual', 'price_actual', 'price_day_ahead')
USING max(reading) GROUP BY zone_id, ts
