WITH totals AS (
    SELECT zone_id, is_renewable, sum(generation_mw) AS mwh, sum(mwh) OVER (PARTITION BY zone_id) AS zone_mwh
    FROM energy_generation JOIN generation_sources USING (source_id)
    GROUP BY zone_id, is_renewable
)
SELECT zone_id, is_renewable, round(mwh * 0.000001, 2)::DECIMAL(20, 2) AS total_twh,
    round((100 * mwh / nullif(zone_mwh, 0))::DECIMAL(38, 11), 1)::DECIMAL(20, 1) AS pct_of_total
FROM totals
