-- uses: stored_pairs
SELECT zone_id, pair_name, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson_r
FROM (SELECT DISTINCT zone_id, unnest(['load_temp', 'renewables_price']) AS pair_name FROM energy_demand)
LEFT JOIN stored_pairs USING (zone_id, pair_name)
GROUP BY ALL
