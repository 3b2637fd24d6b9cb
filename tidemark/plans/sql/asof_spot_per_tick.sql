-- Every tick with the latest spot row of its pair from the preceding hour.
WITH spots AS (
    SELECT ccy_pair, "timestamp" AS spot_time, rate_id,
           CASE WHEN isnan(spot_mid_rate) THEN NULL ELSE spot_mid_rate END AS spot_mid_rate
    FROM (SELECT *, row_number() OVER (PARTITION BY ccy_pair, "timestamp" ORDER BY rate_id DESC) AS rn
          FROM spot_rates) WHERE rn = 1
),
m AS (
    SELECT t.tick_id, t."timestamp", t.ccy_pair,
           CASE WHEN isnan(t.price) THEN NULL ELSE t.price END AS price,
           s.spot_time, s.rate_id, s.spot_mid_rate,
           s.spot_time >= t."timestamp" - INTERVAL 1 HOUR AS ok
    FROM price_ticks t ASOF LEFT JOIN spots s ON t.ccy_pair = s.ccy_pair AND t."timestamp" >= s.spot_time
)
SELECT tick_id, "timestamp", ccy_pair, price,
       CASE WHEN ok THEN spot_time END AS spot_time,
       CASE WHEN ok THEN rate_id END AS rate_id,
       CASE WHEN ok THEN spot_mid_rate END AS spot_mid_rate
FROM m
