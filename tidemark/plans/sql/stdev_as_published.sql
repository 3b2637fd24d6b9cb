-- For each hourly run, the rolling stdevs over only the snaps loaded by ten minutes past the hour.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-11-20 00:00:00', TIMESTAMP '2021-11-23 09:00:00', INTERVAL 1 HOUR)) AS h
),
s AS (
    SELECT h, security_id, snap_time,
           CASE WHEN isfinite(bid) THEN bid END AS fbid,
           CASE WHEN isfinite(mid) THEN mid END AS fmid,
           CASE WHEN isfinite(ask) THEN ask END AS fask,
           row_number() OVER (PARTITION BY h, security_id ORDER BY snap_time) AS rn
    FROM runs JOIN security_snaps ON loaded_at <= h + INTERVAL 10 MINUTE
),
d AS (
    SELECT *, date_diff('microsecond', lag(snap_time) OVER (PARTITION BY h, security_id ORDER BY rn), snap_time) AS delta_us FROM s
),
q AS (
    SELECT *, sum(coalesce(delta_us <> 3600000000, false)::BIGINT) OVER (PARTITION BY h, security_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seq
    FROM d
),
w AS (
    SELECT *,
           CASE WHEN count(fbid) OVER w20 = 20 THEN stddev_samp(fbid) OVER w20 END AS bid_w,
           CASE WHEN count(fmid) OVER w20 = 20 THEN stddev_samp(fmid) OVER w20 END AS mid_w,
           CASE WHEN count(fask) OVER w20 = 20 THEN stddev_samp(fask) OVER w20 END AS ask_w
    FROM q WINDOW w20 AS (PARTITION BY h, security_id, seq ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT security_id, h AS snap_time,
       arg_max(bid_w, rn) FILTER (WHERE snap_time <= h AND bid_w IS NOT NULL) AS bid_stdev,
       arg_max(mid_w, rn) FILTER (WHERE snap_time <= h AND mid_w IS NOT NULL) AS mid_stdev,
       arg_max(ask_w, rn) FILTER (WHERE snap_time <= h AND ask_w IS NOT NULL) AS ask_stdev
FROM w GROUP BY h, security_id
