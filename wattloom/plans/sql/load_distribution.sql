WITH centred AS (
    SELECT zone_id, total_load_actual AS x, x - avg(x) OVER (PARTITION BY zone_id) AS d FROM energy_demand
)
SELECT zone_id, count(*) AS n_rows, avg(x) AS mean_load, if(min(x) < max(x), skewness(d), NULL) AS load_skewness
FROM centred
GROUP BY zone_id
