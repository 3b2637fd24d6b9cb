-- Window stdevs carried forward at any age, at every snap.
SELECT security_id, snap_time, bid_f AS bid_stdev, mid_f AS mid_stdev, ask_f AS ask_stdev FROM ({snap_series_rows}) f
