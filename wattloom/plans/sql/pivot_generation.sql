PIVOT (
    SELECT zone_id, make_timestamp(epoch_us(ts)) AS ts, source_name, generation_mw
    FROM energy_generation LEFT JOIN generation_sources USING (source_id)
) ON source_name IN (
    'biomass', 'fossil_brown_coal_lignite', 'fossil_gas', 'fossil_hard_coal', 'fossil_oil',
    'hydro_pumped_storage_consumption', 'hydro_run_of_river', 'hydro_water_reservoir', 'nuclear', 'other',
    'other_renewable', 'solar', 'waste', 'wind_onshore')
USING max(generation_mw) GROUP BY zone_id, ts
