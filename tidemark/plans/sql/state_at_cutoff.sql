-- Per security, the state at its last snap at or before 2021-11-23 09:00.
WITH f AS ({snap_series_rows}),
l AS (
    SELECT *,
           list(fbid) OVER w AS bw, list(fmid) OVER w AS mw, list(fask) OVER w AS aw
    FROM f WINDOW w AS (PARTITION BY security_id, sequence_id ORDER BY rn ROWS BETWEEN 18 PRECEDING AND CURRENT ROW)
)
SELECT security_id, snap_time AS last_snap_time, run_pos::BIGINT AS run_length,
       bw AS bid_window, mw AS mid_window, aw AS ask_window,
       bid_f AS bid_stdev, mid_f AS mid_stdev, ask_f AS ask_stdev
FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY rn DESC) AS back
      FROM l WHERE snap_time <= TIMESTAMP '2021-11-23 09:00:00')
WHERE back = 1
