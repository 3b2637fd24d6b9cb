-- 20-row window stdevs at every snap, before filling.
SELECT security_id, snap_time, bid_w AS bid_stdev, mid_w AS mid_stdev, ask_w AS ask_stdev FROM ({snap_series_rows}) f
