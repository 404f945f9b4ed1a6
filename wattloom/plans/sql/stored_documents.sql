-- The documents with their times as UTC wall time and their generation as sorted entries.
SELECT zone_id, make_timestamp(epoch_us(record_id)) AS record_id, make_timestamp(epoch_us(ts)) AS ts,
    demand, list_sort(map_entries(generation)) AS generation, weather
FROM hourly_records
