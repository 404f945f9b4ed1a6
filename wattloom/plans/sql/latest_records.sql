-- uses: stored_records
SELECT *, count(*) OVER (PARTITION BY zone_id) AS n_records
FROM stored_records
QUALIFY ts = max(ts) OVER (PARTITION BY zone_id)
