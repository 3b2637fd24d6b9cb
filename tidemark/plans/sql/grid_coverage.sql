-- How each security's snaps cover the 82 hours of the reporting range.
WITH s AS (
    SELECT security_id, snap_time,
           snap_time BETWEEN TIMESTAMP '2021-11-20 00:00:00' AND TIMESTAMP '2021-11-23 09:00:00' AS in_range,
           date_diff('microsecond', TIMESTAMP '2021-11-20 00:00:00', snap_time) % 3600000000 = 0 AS on_hour
    FROM security_snaps
)
SELECT security_id,
       count(DISTINCT snap_time) FILTER (WHERE in_range AND on_hour)::BIGINT AS hours_with_snap,
       (82 - count(DISTINCT snap_time) FILTER (WHERE in_range AND on_hour))::BIGINT AS missing_hours,
       count(*) FILTER (WHERE in_range AND NOT on_hour)::BIGINT AS off_grid_snaps,
       (count(*) FILTER (WHERE in_range AND on_hour) - count(DISTINCT snap_time) FILTER (WHERE in_range AND on_hour))::BIGINT AS repeated_snaps
FROM s GROUP BY security_id
