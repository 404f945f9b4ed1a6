-- uses: stored_records
WITH calendar AS (
    SELECT zone_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS the_day
    FROM stored_records
    GROUP BY zone_id
), dated AS (
    FROM calendar LEFT JOIN (SELECT *, ts::DATE AS the_day FROM stored_records) USING (zone_id, the_day)
)
SELECT zone_id, 'day' AS grain, the_day AS period_date, count(ts) AS n_records, avg(total_load_actual) AS mean_load
FROM dated GROUP BY ALL
UNION ALL
SELECT zone_id, 'month', last_day(the_day), count(ts), avg(total_load_actual) FROM dated GROUP BY ALL
