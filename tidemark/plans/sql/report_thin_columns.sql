-- Report values on securities with fewer than 20 non-null values in that column.
WITH r AS ({stdev_report}),
c AS (SELECT *, count(bid_stdev) OVER w AS nb, count(mid_stdev) OVER w AS nm, count(ask_stdev) OVER w AS na
      FROM r WINDOW w AS (PARTITION BY security_id))
SELECT security_id, snap_time, 'bid_stdev' AS stdev_column, nb::BIGINT AS non_null FROM c WHERE bid_stdev IS NOT NULL AND nb < 20
UNION ALL
SELECT security_id, snap_time, 'mid_stdev', nm::BIGINT FROM c WHERE mid_stdev IS NOT NULL AND nm < 20
UNION ALL
SELECT security_id, snap_time, 'ask_stdev', na::BIGINT FROM c WHERE ask_stdev IS NOT NULL AND na < 20
