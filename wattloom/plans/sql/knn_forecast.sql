-- uses: experiment_feature_frame, standardize_features
WITH points AS (
    SELECT ingest_seq, zone_id, ts, split_name, mw,
        [load_lag1, load_lag24, load_lag168, load_ma24, load_ma168, is_weekend,
            hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, temp_c] AS point
    FROM standardize_features
    JOIN (SELECT ingest_seq, total_load_actual AS mw FROM experiment_feature_frame) USING (ingest_seq)
), nearest AS (
    SELECT q.ingest_seq, q.zone_id, q.ts, q.mw AS actual,
        min_by(c.mw, (list_distance(q.point, c.point), c.ts, c.ingest_seq), 20) AS loads
    FROM points q LEFT JOIN points c ON c.zone_id = q.zone_id AND c.split_name = 'train'
    WHERE q.split_name = 'test'
    GROUP BY ALL
)
SELECT * EXCLUDE (loads), list_avg(loads[:5]) AS predicted_k5, list_avg(loads[:10]) AS predicted_k10,
    list_avg(loads) AS predicted_k20
FROM nearest
