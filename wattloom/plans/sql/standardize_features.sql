-- uses: experiment_feature_frame
WITH cells AS (
    FROM experiment_feature_frame UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (ingest_seq, zone_id, ts, split_name))))
), scales AS (
    SELECT feature, favg(x) AS mean, if(stddev_pop(x) < 1e-9, 1, stddev_pop(x)) AS deviation
    FROM cells
    WHERE split_name = 'train'
    GROUP BY feature
)
PIVOT (FROM cells LEFT JOIN scales USING (feature)) ON feature IN (
    'total_load_actual', 'load_lag1', 'load_lag24', 'load_lag168', 'load_ma24', 'load_ma168', 'is_weekend',
    'hour_sin', 'hour_cos', 'dow_sin', 'dow_cos', 'month_sin', 'month_cos', 'temp_c')
USING max((x - mean) / deviation) GROUP BY ingest_seq, zone_id, ts, split_name
