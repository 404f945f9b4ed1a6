-- uses: standardize_features
SELECT ingest_seq, zone_id, ts, split_name,
    list([total_load_actual, temp_c, hour_sin, hour_cos, dow_sin, dow_cos, is_weekend]) OVER earlier AS history,
    total_load_actual AS target_z
FROM standardize_features
WINDOW earlier AS (PARTITION BY zone_id ORDER BY ts, ingest_seq ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 24
