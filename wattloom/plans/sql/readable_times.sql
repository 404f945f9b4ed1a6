-- Every readable time text of the feeds and the read log, with the UTC instant that it names.
WITH texts AS (
    SELECT time_iso AS time_text FROM energy_feed
    UNION SELECT dt_iso FROM weather_feed
    UNION SELECT unnest([record_key, start_date, end_date]) FROM read_requests
), parts AS (
    SELECT time_text, unnest(regexp_extract(
        time_text,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day_text', 'clock', 'direction', 'offset_hours', 'offset_minutes']))
    FROM texts
), typed AS (
    SELECT time_text, try_cast(trim(day_text || ' ' || clock) AS TIMESTAMP) AS wall_time,
        coalesce(try_cast(offset_hours AS INT) * 60 + try_cast(offset_minutes AS INT), 0)
            * if(direction = '-', -1, 1) AS ahead
    FROM parts
    WHERE day_text >= '0001' AND clock < '24'
)
SELECT time_text, wall_time - to_minutes(ahead) AS ts
FROM typed
WHERE wall_time IS NOT NULL AND abs(ahead) <= 18 * 60
