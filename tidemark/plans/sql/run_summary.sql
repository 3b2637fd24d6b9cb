-- One line per contiguous run.
SELECT security_id, sequence_id, min(snap_time) AS run_start, max(snap_time) AS run_end, count(*)::BIGINT AS snaps
FROM ({snap_series_rows}) f GROUP BY security_id, sequence_id
