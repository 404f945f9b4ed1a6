WITH numbers AS (
    SELECT zone_id, city_name, temp_k, pressure, humidity, wind_speed, clouds_all, wind_deg::DOUBLE AS wind_deg
    FROM weather_feed
    WHERE city_name IS NOT NULL
), finite AS (
    SELECT zone_id, city_name,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (zone_id, city_name))) THEN COLUMNS(* EXCLUDE (zone_id, city_name)) END
    FROM numbers
)
SELECT zone_id, city_name, round_even(favg(COLUMNS(* EXCLUDE (zone_id, city_name)))::DECIMAL(38, 8), 2)::DOUBLE
FROM finite
GROUP BY zone_id, city_name
