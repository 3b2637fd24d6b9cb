-- Stretches of 20 or more snaps of one run with the same finite price.
WITH v AS (
    SELECT security_id, snap_time, rn, sequence_id, unnest(['bid', 'mid', 'ask']) AS price_column, unnest([fbid, fmid, fask]) AS price
    FROM ({snap_series_rows}) f
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY security_id, price_column, sequence_id ORDER BY rn)
            - row_number() OVER (PARTITION BY security_id, price_column, sequence_id, price ORDER BY rn) AS stretch
    FROM v
)
SELECT security_id, price_column, min(snap_time) AS frozen_from, max(snap_time) AS frozen_to, count(*) AS snaps, price
FROM p WHERE price IS NOT NULL
GROUP BY security_id, price_column, sequence_id, stretch, price HAVING count(*) >= 20
