-- Each window deviation with the number of earlier ones of its security, and of those below it.
WITH v AS (
    SELECT security_id, snap_time, unnest(['bid_stdev', 'mid_stdev', 'ask_stdev']) AS stdev_column, unnest([bid_w, mid_w, ask_w]) AS stdev
    FROM ({snap_series_rows}) f
),
k AS (SELECT * FROM v WHERE stdev IS NOT NULL),
c AS (
    SELECT a.security_id, a.snap_time, a.stdev_column, a.stdev, count(b.stdev) AS earlier_values,
           count(*) FILTER (WHERE a.stdev - b.stdev > a.stdev * 1e-9) AS lower_values
    FROM k a LEFT JOIN k b ON a.security_id = b.security_id AND a.stdev_column = b.stdev_column AND b.snap_time < a.snap_time
    GROUP BY ALL
)
SELECT *, CASE WHEN earlier_values > 0 THEN lower_values / earlier_values END AS share_lower FROM c
