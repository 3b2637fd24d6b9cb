-- Every snap row with its run number, 20-row window stdevs and forward-filled stdevs.
-- Works on raw rows: copies are ordered arbitrarily among themselves, which is
-- safe because they are identical.
WITH s AS (
    SELECT security_id, snap_time,
           CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
           CASE WHEN isnan(mid) THEN NULL ELSE mid END AS mid,
           CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
           loaded_at,
           CASE WHEN isfinite(bid) THEN bid END AS fbid,
           CASE WHEN isfinite(mid) THEN mid END AS fmid,
           CASE WHEN isfinite(ask) THEN ask END AS fask
    FROM security_snaps
),
r AS (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY snap_time) AS rn FROM s),
d AS (
    SELECT *, date_diff('microsecond', lag(snap_time) OVER (PARTITION BY security_id ORDER BY rn), snap_time) AS delta_us
    FROM r
),
q AS (SELECT *, coalesce(delta_us <> 3600000000, false) AS contiguity_broken FROM d),
runs AS (
    SELECT *, sum(contiguity_broken::BIGINT) OVER (PARTITION BY security_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sequence_id
    FROM q
),
win AS (
    SELECT *,
           CASE WHEN count(fbid) OVER w20 = 20 THEN stddev_samp(fbid) OVER w20 END AS bid_w,
           CASE WHEN count(fmid) OVER w20 = 20 THEN stddev_samp(fmid) OVER w20 END AS mid_w,
           CASE WHEN count(fask) OVER w20 = 20 THEN stddev_samp(fask) OVER w20 END AS ask_w,
           row_number() OVER (PARTITION BY security_id, sequence_id ORDER BY rn) AS run_pos
    FROM runs
    WINDOW w20 AS (PARTITION BY security_id, sequence_id ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT *,
       last_value(bid_w IGNORE NULLS) OVER wf AS bid_f,
       last_value(mid_w IGNORE NULLS) OVER wf AS mid_f,
       last_value(ask_w IGNORE NULLS) OVER wf AS ask_f
FROM win
WINDOW wf AS (PARTITION BY security_id ORDER BY rn ROWS UNBOUNDED PRECEDING)
