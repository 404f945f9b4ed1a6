-- The five measures of every weather row in long form, with the stripped name and the reading if plausible.
-- uses: readable_times
SELECT ingest_seq, zone_id, ts, city_name, measure,
    nullif(regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS stripped_name,
    if(isfinite(raw), raw, NULL) AS reading,
    CASE
        WHEN measure = 'pressure' AND reading NOT BETWEEN 931 AND 1051 THEN NULL
        WHEN measure = 'wind_speed' AND reading > 50 THEN NULL
        ELSE reading
    END AS plausible
FROM weather_feed UNPIVOT INCLUDE NULLS (raw FOR measure IN (temp_k, pressure, humidity, wind_speed, clouds_all))
LEFT JOIN readable_times ON dt_iso = time_text
