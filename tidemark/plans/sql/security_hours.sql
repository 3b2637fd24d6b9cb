-- Every security with every hour of 2021-11-20 00:00 .. 2021-11-23 09:00.
SELECT i.security_id, g.snap_time FROM (SELECT DISTINCT security_id FROM security_snaps) i,
    (SELECT unnest(generate_series(TIMESTAMP '2021-11-20 00:00:00', TIMESTAMP '2021-11-23 09:00:00', INTERVAL 1 HOUR)) AS snap_time) g
