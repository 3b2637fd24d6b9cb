-- Snaps as stored, NaN as null.
SELECT security_id, snap_time,
       CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid, CASE WHEN isnan(mid) THEN NULL ELSE mid END AS mid,
       CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask, loaded_at
FROM security_snaps
