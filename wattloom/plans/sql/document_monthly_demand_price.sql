-- uses: stored_documents
WITH monthly AS (
    SELECT zone_id, strftime(ts, '%Y-%m') AS month_label,
        avg(demand.total_load_actual) FILTER (isfinite(demand.total_load_actual)) AS mean_load,
        avg(demand.price_actual) FILTER (isfinite(demand.price_actual)) AS mean_price
    FROM stored_documents
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, month_label, round_even(mean_load::DECIMAL(38, 8), 0)::DOUBLE AS avg_load_mw,
    round_even(mean_price::DECIMAL(38, 8), 2)::DOUBLE AS avg_price
FROM monthly
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY month_label) <= 12
