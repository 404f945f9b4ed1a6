WITH loads AS (
    SELECT zone_id, (total_load_actual * 100)::BIGINT AS cents FROM energy_demand
), ranges AS (
    SELECT zone_id, if(min(cents) = max(cents), 50, 0) AS pad, min(cents) - pad AS low, max(cents) + pad - low AS span
    FROM loads
    GROUP BY zone_id
), bins AS (
    SELECT zone_id, bin_no::INT AS bin_no, 60 * low + span * bin_no AS opens, opens + span AS closes
    FROM (SELECT *, unnest(range(60)) AS bin_no FROM ranges)
)
SELECT zone_id, bin_no, opens / 6000 AS bin_low, closes / 6000 AS bin_high,
    count(*) FILTER (60 * cents >= opens AND (60 * cents < closes OR bin_no = 59)) AS n_records
FROM bins JOIN loads USING (zone_id)
GROUP BY ALL
