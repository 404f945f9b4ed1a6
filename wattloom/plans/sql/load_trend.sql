-- uses: stored_records
WITH monthly AS (
    SELECT zone_id, last_day(ts) AS month_end,
        date_diff('month', min(month_end) OVER (PARTITION BY zone_id), month_end)::INT AS month_no,
        avg(total_load_actual) AS mean_load
    FROM stored_records
    GROUP BY zone_id, month_end
), lines AS (
    SELECT zone_id, regr_slope(mean_load, month_no) AS slope, regr_intercept(mean_load, month_no) AS intercept
    FROM monthly
    GROUP BY zone_id
    HAVING count(*) > 1
)
SELECT monthly.*, intercept + slope * month_no AS fitted_load, 12 * slope AS trend_mw_per_year
FROM monthly LEFT JOIN lines USING (zone_id)
