-- Report (security, hour) pairs present more than once.
SELECT security_id, snap_time, count(*)::BIGINT AS copies FROM ({stdev_report}) r
GROUP BY ALL HAVING count(*) > 1
