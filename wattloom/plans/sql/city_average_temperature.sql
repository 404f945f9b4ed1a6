-- uses: unwind_document_weather
WITH means AS (
    SELECT zone_id, city, (avg(temp_c) FILTER (isfinite(temp_c)))::DECIMAL(38, 8) AS mean
    FROM unwind_document_weather
    GROUP BY ALL
)
SELECT zone_id,
    (row_number() OVER (PARTITION BY zone_id ORDER BY mean DESC NULLS LAST, city NULLS LAST))::INT AS warm_rank,
    city, round_even(mean, 2)::DOUBLE AS avg_temp_c
FROM means
