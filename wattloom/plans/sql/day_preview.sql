-- uses: stored_records
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY ts))::INT AS row_no,
    ts, total_load_actual, price_actual
FROM stored_records
WHERE ts BETWEEN '2018-06-01 00:00:00' AND '2018-06-01 23:00:00'
QUALIFY row_no <= 10
