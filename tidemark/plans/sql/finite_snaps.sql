-- Snaps with NaN and infinite prices as null.
SELECT security_id, snap_time,
       CASE WHEN isfinite(bid) THEN bid END AS bid, CASE WHEN isfinite(mid) THEN mid END AS mid,
       CASE WHEN isfinite(ask) THEN ask END AS ask, loaded_at
FROM security_snaps
