-- uses: stored_documents
SELECT zone_id,
    (row_number() OVER (PARTITION BY zone_id ORDER BY load_mw DESC, ts NULLS LAST, record_id))::INT AS peak_rank,
    ts, load_mw
FROM (SELECT *, demand.total_load_actual AS load_mw FROM stored_documents)
WHERE isfinite(load_mw)
QUALIFY peak_rank <= 5
