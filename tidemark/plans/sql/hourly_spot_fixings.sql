-- Per pair and hour of 2021-11-19 00:00 .. 2021-11-23 23:00, the latest spot in the preceding hour.
WITH spots AS (
    SELECT ccy_pair, "timestamp" AS spot_time,
           CASE WHEN isnan(spot_mid_rate) THEN NULL ELSE spot_mid_rate END AS spot_mid_rate
    FROM (SELECT *, row_number() OVER (PARTITION BY ccy_pair, "timestamp" ORDER BY rate_id DESC) AS rn
          FROM spot_rates) WHERE rn = 1
),
grid AS (
    SELECT p.ccy_pair, g.hour FROM (SELECT DISTINCT ccy_pair FROM spot_rates) p,
        (SELECT unnest(generate_series(TIMESTAMP '2021-11-19 00:00:00', TIMESTAMP '2021-11-23 23:00:00', INTERVAL 1 HOUR)) AS hour) g
)
SELECT g.ccy_pair, g.hour,
       CASE WHEN s.spot_time >= g.hour - INTERVAL 1 HOUR THEN s.spot_time END AS spot_time,
       CASE WHEN s.spot_time >= g.hour - INTERVAL 1 HOUR THEN s.spot_mid_rate END AS spot_mid_rate
FROM grid g ASOF LEFT JOIN spots s ON g.ccy_pair = s.ccy_pair AND g.hour >= s.spot_time
