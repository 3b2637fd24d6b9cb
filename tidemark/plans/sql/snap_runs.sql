-- Every snap with its delta, contiguity break and run number.
SELECT security_id, snap_time, bid, mid, ask, loaded_at, delta_us, contiguity_broken, sequence_id
FROM ({snap_series_rows}) f
