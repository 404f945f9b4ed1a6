-- uses: load_feature_frame
WITH times AS (
    SELECT ts, count(*) AS n_rows, row_number() OVER (ORDER BY ts) - 1 AS place, count(*) OVER () AS n
    FROM load_feature_frame
    WHERE split_name = 'train'
    GROUP BY ts
), roles AS (
    SELECT *, n - (3 - fold_no) * (n // 4) AS cut, place < cut AS trains, NOT trains AND place < cut + n // 4 AS checks
    FROM (SELECT *, unnest([0, 1, 2]) AS fold_no FROM times)
    WHERE n >= 4
)
SELECT fold_no, max(ts) FILTER (trains) AS train_end_ts, min(ts) FILTER (checks) AS valid_start_ts,
    max(ts) FILTER (checks) AS valid_end_ts, (sum(n_rows) FILTER (trains))::BIGINT AS n_train,
    (sum(n_rows) FILTER (checks))::BIGINT AS n_valid
FROM roles
GROUP BY fold_no
