-- Hourly report over [{start}, {end}]: per security and hour, the filled stdevs of the
-- latest eligible snap (on an hour inside the range, or the last snap before it);
-- one row per copy of a snap exactly on the hour.
WITH f AS ({snap_series_rows}),
grid AS (
    SELECT i.security_id, g.h
    FROM (SELECT DISTINCT security_id FROM security_snaps) i,
         (SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)) AS h) g
),
eligible AS (
    SELECT security_id, snap_time, bid_f, mid_f, ask_f FROM f
    WHERE snap_time BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
      AND date_diff('microsecond', TIMESTAMP '{start}', snap_time) % 3600000000 = 0
    UNION ALL
    SELECT security_id, snap_time, bid_f, mid_f, ask_f FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY rn DESC) AS back
        FROM f WHERE snap_time < TIMESTAMP '{start}'
    ) WHERE back = 1
),
exact AS (
    SELECT g.security_id, g.h AS snap_time, e.bid_f, e.mid_f, e.ask_f
    FROM grid g JOIN eligible e ON e.security_id = g.security_id AND e.snap_time = g.h
),
other AS (
    SELECT g.security_id, g.h FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM exact x WHERE x.security_id = g.security_id AND x.snap_time = g.h)
)
SELECT security_id, snap_time, bid_f AS bid_stdev, mid_f AS mid_stdev, ask_f AS ask_stdev FROM exact
UNION ALL
SELECT o.security_id, o.h AS snap_time, e.bid_f, e.mid_f, e.ask_f
FROM other o ASOF LEFT JOIN eligible e ON o.security_id = e.security_id AND o.h >= e.snap_time
