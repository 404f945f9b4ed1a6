-- uses: stored_records
SELECT zone_id, date_trunc('month', ts)::TIMESTAMP AS month_start,
    round(avg(total_load_actual)::DECIMAL(30, 9))::DECIMAL(10, 0) AS avg_load_mw,
    round(avg(price_actual)::DECIMAL(30, 9), 2)::DECIMAL(10, 2) AS avg_price
FROM stored_records
GROUP BY zone_id, month_start
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY month_start) <= 12
