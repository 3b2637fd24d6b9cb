-- (security, time) stored more than once.
SELECT security_id, snap_time, count(*)::BIGINT AS copies FROM security_snaps GROUP BY ALL HAVING count(*) > 1
