-- uses: stored_records
SELECT zone_id, year(ts)::INT AS year_no, count(*) AS n_records,
    round_even(avg(total_load_actual)::DECIMAL(30, 9), 0)::DECIMAL(10, 0) AS mean_load
FROM stored_records
GROUP BY ALL
