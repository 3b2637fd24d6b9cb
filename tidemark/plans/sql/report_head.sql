-- The first 50 report rows of security SEC0000001 by time.
SELECT * FROM ({stdev_report}) r WHERE security_id = 'SEC0000001' ORDER BY snap_time LIMIT 50
