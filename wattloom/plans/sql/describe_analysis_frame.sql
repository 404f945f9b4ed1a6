-- uses: build_analysis_frame
WITH figures AS (
    SELECT zone_id, column_name, count(reading) AS n_values, favg(reading) AS mean_value,
        stddev_samp(reading) AS std_value, min(reading) AS min_value, quantile_cont(reading, 0.25) AS q1,
        quantile_cont(reading, 0.5) AS q2, quantile_cont(reading, 0.75) AS q3, max(reading) AS max_value
    FROM build_analysis_frame
        UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, zone_id, ts))))
    GROUP BY ALL
)
SELECT zone_id, column_name, n_values, round_even(COLUMNS('_value$|^q')::DECIMAL(38, 8), 2)::DOUBLE
FROM figures
