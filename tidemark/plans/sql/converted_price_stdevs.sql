-- Per pair and hour, the sample deviation of the latest 20 consecutive hourly converted prices.
WITH c AS ({converted_prices}),
snaps AS (
    SELECT ccy_pair, date_trunc('hour', "timestamp" - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS h,
           arg_max(new_price, struct_pack(a := "timestamp", b := tick_id)) AS price
    FROM c WHERE isfinite(new_price) GROUP BY ALL
),
windows AS (
    SELECT a.ccy_pair, a.h, stddev_samp(b.price) AS stdev
    FROM snaps a JOIN snaps b ON a.ccy_pair = b.ccy_pair AND b.h BETWEEN a.h - INTERVAL 19 HOUR AND a.h
    GROUP BY a.ccy_pair, a.h HAVING count(*) = 20
),
grid AS (
    SELECT ccy_pair, unnest(generate_series(TIMESTAMP '2021-11-20 00:00:00', TIMESTAMP '2021-11-23 09:00:00', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT ccy_pair FROM snaps)
)
SELECT g.ccy_pair, g.hour, w.h AS window_end, w.stdev AS price_stdev
FROM grid g ASOF LEFT JOIN windows w ON g.ccy_pair = w.ccy_pair AND g.hour >= w.h
