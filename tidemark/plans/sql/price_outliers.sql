-- Ticks far from the median price of their pair and day, in units of the median distance.
WITH t AS (
    SELECT DISTINCT tick_id, "timestamp", ccy_pair, source, price, CAST("timestamp" AS DATE) AS day
    FROM price_ticks WHERE isfinite(price)
),
m AS (SELECT *, median(price) OVER (PARTITION BY ccy_pair, day) AS median_price FROM t),
s AS (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY ccy_pair, day) AS spread FROM m),
scored AS (SELECT *, CASE WHEN spread > 0 THEN 0.6745 * (price - median_price) / spread END AS score FROM s)
SELECT tick_id, "timestamp", ccy_pair, source, price, median_price, spread, score
FROM scored WHERE abs(score) > 3.5 OR (spread = 0 AND price <> median_price)
