-- uses: stored_records
WITH smoothed AS (
    SELECT zone_id, total_load_actual AS x, if(count(*) OVER daily = 24, avg(x) OVER daily, NULL) AS mean
    FROM stored_records
    WHERE ts >= '2017-01-01' AND ts < '2017-03-01'
    WINDOW daily AS (PARTITION BY zone_id ORDER BY ts ROWS 23 PRECEDING)
)
SELECT zone_id, count(*) AS n_records, stddev_samp(x) AS raw_std, stddev_samp(mean) AS smoothed_std,
    100 * (1 - smoothed_std / nullif(raw_std, 0)) AS reduction_pct
FROM smoothed
GROUP BY zone_id
