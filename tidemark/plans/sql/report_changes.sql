-- Values of the report over all snaps that differ from those over the snaps loaded by 2021-11-21 12:00.
WITH all_snaps AS (SELECT * FROM security_snaps),
early AS (
    -- The report's statements read security_snaps, here only the rows loaded by then.
    WITH security_snaps AS (SELECT * FROM all_snaps WHERE loaded_at <= TIMESTAMP '2021-11-21 12:00:00')
    SELECT * FROM ({stdev_report})
),
old AS (
    UNPIVOT (SELECT DISTINCT security_id, snap_time, coalesce(bid_stdev, -1) AS bid_stdev, coalesce(mid_stdev, -1) AS mid_stdev, coalesce(ask_stdev, -1) AS ask_stdev FROM early)
    ON bid_stdev, mid_stdev, ask_stdev INTO NAME stdev_column VALUE v
),
new AS (
    UNPIVOT (SELECT DISTINCT security_id, snap_time, coalesce(bid_stdev, -1) AS bid_stdev, coalesce(mid_stdev, -1) AS mid_stdev, coalesce(ask_stdev, -1) AS ask_stdev FROM ({stdev_report}))
    ON bid_stdev, mid_stdev, ask_stdev INTO NAME stdev_column VALUE v
),
both_values AS (
    SELECT security_id, snap_time, stdev_column, nullif(old.v, -1) AS old_stdev, nullif(new.v, -1) AS new_stdev
    FROM old FULL JOIN new USING (security_id, snap_time, stdev_column)
)
SELECT *, new_stdev - old_stdev AS change, snap_time < TIMESTAMP '2021-11-21 12:00:00' AS restated
FROM both_values
WHERE (old_stdev IS NULL) <> (new_stdev IS NULL) OR abs(new_stdev - old_stdev) > greatest(new_stdev, old_stdev) * 1e-6
