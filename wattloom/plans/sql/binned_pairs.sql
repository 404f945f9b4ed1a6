-- The mean of y in equal, right-closed bins of x.
-- uses: stored_pairs
WITH ranged AS (
    SELECT *, if(pair_name = 'load_temp', 30, 25) AS bins, min(x) OVER own AS low, max(x) OVER own - low AS span
    FROM stored_pairs
    WINDOW own AS (PARTITION BY pair_name, zone_id)
), binned AS (
    SELECT *, if(span = 0, (bins - 1) // 2, greatest(0, ceil(round(bins * (x - low) / span, 9)) - 1))::INT AS bin_no,
        low + if(bin_no = 0, -0.001 * span, span * bin_no / bins) AS opens, low + span * (bin_no + 1) / bins AS closes
    FROM ranged
)
SELECT pair_name, zone_id, bin_no, (opens + closes) / 2 AS bin_mid, count(*) AS n_pairs, avg(y) AS mean
FROM binned
GROUP BY ALL
