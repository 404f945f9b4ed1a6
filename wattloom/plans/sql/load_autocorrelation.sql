WITH numbered AS (
    SELECT zone_id, total_load_actual::DOUBLE AS x, row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS place
    FROM energy_demand
), pairs AS (
    SELECT a.zone_id, lag_rows::INT AS lag_rows, if(b.x IS NULL, NULL, a.x) AS y, b.x
    FROM (SELECT *, unnest(range(1, 193)) AS lag_rows FROM numbered) a
    LEFT JOIN numbered b ON b.zone_id = a.zone_id AND b.place = a.place - lag_rows
)
SELECT zone_id, lag_rows, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS autocorr
FROM pairs
GROUP BY ALL
