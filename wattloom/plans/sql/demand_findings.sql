-- uses: build_analysis_frame
WITH frame AS (
    SELECT zone_id, ts, ingest_seq, total_load_actual AS mw, temp_c, price_actual,
        generation_solar + generation_wind_onshore AS renewables, mw - avg(mw) OVER (PARTITION BY zone_id) AS centred,
        [lag(mw, 1) OVER series, lag(mw, 24) OVER series, lag(mw, 168) OVER series] AS lags
    FROM build_analysis_frame
    WHERE mw IS NOT NULL
    WINDOW series AS (PARTITION BY zone_id ORDER BY ts, ingest_seq)
), shape AS (
    SELECT zone_id, count(*) AS n_rows, avg(mw) AS mean_load,
        if(min(mw) < max(mw), skewness(centred), NULL) AS load_skewness
    FROM frame GROUP BY zone_id
), extremes AS (
    SELECT zone_id, first(slot ORDER BY mean, slot) AS low_hour, first(slot ORDER BY mean DESC, slot) AS peak_hour
    FROM (SELECT zone_id, hour(ts)::INT AS slot, round(avg(mw), 6) AS mean FROM frame GROUP BY ALL)
    GROUP BY zone_id
), lines AS (
    SELECT zone_id, 12 * regr_slope(mean, month_no) AS trend_mw_per_year
    FROM (SELECT zone_id, year(ts) * 12 + month(ts) AS month_no, avg(mw) AS mean FROM frame GROUP BY ALL)
    GROUP BY zone_id HAVING count(*) > 1
), smoothing AS (
    SELECT zone_id, 100 * (1 - stddev_samp(mean) / nullif(stddev_samp(mw), 0)) AS reduction_pct
    FROM (
        SELECT zone_id, mw, if(count(*) OVER daily = 24, avg(mw) OVER daily, NULL) AS mean
        FROM frame
        WHERE ts >= '2017-01-01' AND ts < '2017-03-01'
        WINDOW daily AS (PARTITION BY zone_id ORDER BY ts, ingest_seq ROWS 23 PRECEDING))
    GROUP BY zone_id
), pairs AS (
    SELECT zone_id, unnest(range(5)) AS pair_no, unnest(lags || [temp_c, renewables]) AS x,
        unnest([mw, mw, mw, mw, price_actual]) AS y
    FROM frame
), correlations AS (
    SELECT zone_id, list(r ORDER BY pair_no) AS r
    FROM (SELECT zone_id, pair_no, if(regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0, corr(x, y), NULL) AS r
        FROM pairs GROUP BY ALL)
    GROUP BY zone_id
)
SELECT shape.*, low_hour, peak_hour, trend_mw_per_year, r[1] AS autocorr_1, r[2] AS autocorr_24, r[3] AS autocorr_168,
    reduction_pct, r[4] AS load_temp_r, r[5] AS renewables_price_r
FROM shape JOIN extremes USING (zone_id) JOIN correlations USING (zone_id)
LEFT JOIN lines USING (zone_id) LEFT JOIN smoothing USING (zone_id)
