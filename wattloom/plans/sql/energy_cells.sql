-- The 17 measures of every energy row in long form. Missing values and unreadable times are null.
-- uses: readable_times
SELECT ingest_seq, zone_id, ts, measure, if(isfinite(raw), raw, NULL) AS reading
FROM energy_feed UNPIVOT INCLUDE NULLS (raw FOR measure IN (
    total_load_actual, price_actual, price_day_ahead, generation_biomass, generation_fossil_brown_coal_lignite,
    generation_fossil_gas, generation_fossil_hard_coal, generation_fossil_oil,
    generation_hydro_pumped_storage_consumption, generation_hydro_run_of_river, generation_hydro_water_reservoir,
    generation_nuclear, generation_other, generation_other_renewable, generation_solar, generation_waste,
    generation_wind_onshore))
LEFT JOIN readable_times ON time_iso = time_text
