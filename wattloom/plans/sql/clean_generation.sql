-- uses: clean_energy_cells
SELECT zone_id, ts, replace(measure, 'generation_', '') AS source_name, reading AS generation_mw
FROM clean_energy_cells
WHERE measure LIKE 'generation%'
