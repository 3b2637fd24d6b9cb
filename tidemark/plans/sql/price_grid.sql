-- Bid, mid and ask on the hourly grid: per column, the last finite value of the eligible snaps.
WITH f AS ({snap_series_rows}),
grid AS (
    SELECT i.security_id, g.h
    FROM (SELECT DISTINCT security_id FROM security_snaps) i,
         (SELECT unnest(generate_series(TIMESTAMP '2021-11-20 00:00:00', TIMESTAMP '2021-11-23 09:00:00', INTERVAL 1 HOUR)) AS h) g
),
el AS (
    SELECT security_id, snap_time, rn, fbid, fmid, fask FROM f
    WHERE snap_time BETWEEN TIMESTAMP '2021-11-20 00:00:00' AND TIMESTAMP '2021-11-23 09:00:00'
      AND date_diff('microsecond', TIMESTAMP '2021-11-20 00:00:00', snap_time) % 3600000000 = 0
    UNION ALL
    SELECT security_id, snap_time, rn, fbid, fmid, fask FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY rn DESC) AS back
        FROM f WHERE snap_time < TIMESTAMP '2021-11-20 00:00:00'
    ) WHERE back = 1
),
eligible AS (
    SELECT security_id, snap_time,
           last_value(fbid IGNORE NULLS) OVER w AS bid,
           last_value(fmid IGNORE NULLS) OVER w AS mid,
           last_value(fask IGNORE NULLS) OVER w AS ask
    FROM el WINDOW w AS (PARTITION BY security_id ORDER BY snap_time, rn ROWS UNBOUNDED PRECEDING)
),
exact AS (
    SELECT g.security_id, g.h AS snap_time, e.bid, e.mid, e.ask
    FROM grid g JOIN eligible e ON e.security_id = g.security_id AND e.snap_time = g.h
),
other AS (
    SELECT g.security_id, g.h FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM exact x WHERE x.security_id = g.security_id AND x.snap_time = g.h)
)
SELECT * FROM exact
UNION ALL
SELECT o.security_id, o.h AS snap_time, e.bid, e.mid, e.ask
FROM other o ASOF LEFT JOIN eligible e ON o.security_id = e.security_id AND o.h >= e.snap_time
