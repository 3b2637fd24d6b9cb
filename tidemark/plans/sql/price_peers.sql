-- The ten securities whose hourly returns correlate best with each one's, over 100 common hours or more.
WITH s AS (
    SELECT DISTINCT security_id, snap_time, mid FROM security_snaps
    WHERE isfinite(mid) AND mid > 0 AND snap_time = date_trunc('hour', snap_time)
),
r AS (
    SELECT b.security_id, b.snap_time, ln(b.mid / a.mid) AS ret
    FROM s a JOIN s b ON a.security_id = b.security_id AND b.snap_time = a.snap_time + INTERVAL 1 HOUR
),
pairs AS (
    SELECT a.security_id, b.security_id AS peer_id, round(corr(a.ret, b.ret), 9) AS correlation, count(*) AS common_hours
    FROM r a JOIN r b ON a.snap_time = b.snap_time AND a.security_id <> b.security_id
    GROUP BY ALL
    HAVING count(*) >= 100 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT security_id, row_number() OVER (PARTITION BY security_id ORDER BY correlation DESC, peer_id) AS peer_rank,
       peer_id, correlation, common_hours
FROM pairs QUALIFY peer_rank <= 10
