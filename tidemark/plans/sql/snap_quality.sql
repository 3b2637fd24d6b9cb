-- Per security: rows, repeats, off-hour rows, null and non-finite cells, first and last snap.
SELECT security_id, count(*)::BIGINT AS snaps,
       (count(*) - count(DISTINCT snap_time))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE date_diff('microsecond', TIMESTAMP '2021-11-20 00:00:00', snap_time) % 3600000000 <> 0)::BIGINT AS off_hour_snaps,
       (count(*) FILTER (WHERE bid IS NULL) + count(*) FILTER (WHERE mid IS NULL) + count(*) FILTER (WHERE ask IS NULL))::BIGINT AS null_values,
       (count(*) FILTER (WHERE NOT isfinite(bid)) + count(*) FILTER (WHERE NOT isfinite(mid)) + count(*) FILTER (WHERE NOT isfinite(ask)))::BIGINT AS non_finite_values,
       min(snap_time) AS first_snap, max(snap_time) AS last_snap
FROM security_snaps GROUP BY security_id
