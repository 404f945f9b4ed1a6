-- uses: load_feature_frame
SELECT zone_id, count(*) AS n_test, count(*) FILTER (actual = 0) AS n_zero,
    round_even(avg(abs(miss))::DECIMAL(38, 8), 1)::DOUBLE AS mae,
    round_even(sqrt(avg(miss * miss))::DECIMAL(38, 8), 1)::DOUBLE AS rmse,
    round_even((100 * avg(abs(miss / nullif(actual, 0))))::DECIMAL(38, 8), 2)::DOUBLE AS mape_pct,
    round_even((1 - avg(miss * miss) / nullif(round(var_pop(actual), 15), 0))::DECIMAL(38, 8), 4)::DOUBLE AS r2
FROM (SELECT *, total_load_actual AS actual, actual - load_lag1 AS miss FROM load_feature_frame)
WHERE split_name = 'test'
GROUP BY zone_id
