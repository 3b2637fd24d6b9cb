-- Hourly open, high, low, close and time-weighted average of each pair's converted price.
WITH t AS (
    SELECT DISTINCT ccy_pair, "timestamp", tick_id, new_price, date_trunc('hour', "timestamp") AS hour
    FROM ({converted_prices}) c WHERE isfinite(new_price)
),
w AS (
    SELECT *, date_diff('microsecond', "timestamp",
                        coalesce(lead("timestamp") OVER (PARTITION BY ccy_pair, hour ORDER BY "timestamp", tick_id),
                                 hour + INTERVAL 1 HOUR)) AS held
    FROM t
)
SELECT ccy_pair, hour, count(*) AS ticks,
       arg_min(new_price, struct_pack(a := "timestamp", b := tick_id)) AS open,
       max(new_price) AS high, min(new_price) AS low,
       arg_max(new_price, struct_pack(a := "timestamp", b := tick_id)) AS close,
       sum(new_price * held) / sum(held) AS twap
FROM w GROUP BY ccy_pair, hour
