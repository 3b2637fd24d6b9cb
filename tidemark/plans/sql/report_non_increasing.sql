-- Report rows whose time does not exceed the previous row's time within the security.
SELECT security_id, snap_time FROM (
    SELECT security_id, snap_time, lag(snap_time) OVER (PARTITION BY security_id ORDER BY snap_time) AS prev
    FROM ({stdev_report}) r
) WHERE prev IS NOT NULL AND snap_time <= prev
