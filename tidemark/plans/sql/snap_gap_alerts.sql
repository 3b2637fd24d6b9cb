-- One alert per contiguity break.
SELECT security_id, lag_time AS prev_snap_time, snap_time, delta_us AS gap_us FROM (
    SELECT *, lag(snap_time) OVER (PARTITION BY security_id ORDER BY rn) AS lag_time FROM ({snap_series_rows}) f
) WHERE contiguity_broken
