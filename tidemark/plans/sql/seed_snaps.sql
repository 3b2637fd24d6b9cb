-- Each security's last snap before 2021-11-20 00:00.
SELECT DISTINCT security_id, snap_time, bid, mid, ask, loaded_at FROM (
    SELECT *, max(snap_time) OVER (PARTITION BY security_id) AS last_t FROM ({snap_series_rows}) f
    WHERE snap_time < TIMESTAMP '2021-11-20 00:00:00'
) WHERE snap_time = last_t
