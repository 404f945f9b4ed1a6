-- uses: readable_times
WITH kept AS (
    FROM energy_feed JOIN readable_times ON time_iso = time_text
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY zone_id, ts)
), pairs AS (
    SELECT zone_id, unnest(['load', 'solar', 'wind', 'price']) AS quantity,
        unnest([total_load_forecast, forecast_solar_day_ahead, forecast_wind_onshore_day_ahead, price_day_ahead])
            AS told,
        unnest([total_load_actual, generation_solar, generation_wind_onshore, price_actual]) AS actual
    FROM kept
)
SELECT zone_id, quantity, count(*) AS n_pairs, count(*) FILTER (actual = 0) AS n_zero,
    round_even(avg(abs(miss))::DECIMAL(38, 8), 1)::DOUBLE AS mae,
    round_even(sqrt(avg(miss * miss))::DECIMAL(38, 8), 1)::DOUBLE AS rmse,
    round_even((100 * avg(abs(miss / nullif(actual, 0))))::DECIMAL(38, 8), 2)::DOUBLE AS mape_pct,
    round_even((1 - avg(miss * miss) / nullif(var_pop(actual), 0))::DECIMAL(38, 8), 4)::DOUBLE AS r2
FROM (SELECT *, actual - told AS miss FROM pairs WHERE isfinite(actual) AND isfinite(told))
GROUP BY zone_id, quantity
