-- Converted prices: every tick with its pair flags, as-of spot rate, new price and comment.
-- Runs on DuckDB over the views pair_ref, price_ticks and spot_rates.
WITH ticks AS (
    SELECT tick_id, "timestamp", ccy_pair,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           source, received_at
    FROM price_ticks
),
spots AS (
    SELECT ccy_pair, "timestamp" AS spot_time, rate_id,
           CASE WHEN isnan(spot_mid_rate) THEN NULL ELSE spot_mid_rate END AS spot_mid_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ccy_pair, "timestamp" ORDER BY rate_id DESC) AS rn
        FROM spot_rates
    ) WHERE rn = 1
),
matched AS (
    SELECT t.*,
           CASE WHEN s.spot_time >= t."timestamp" - INTERVAL 1 HOUR THEN s.spot_mid_rate END AS spot_mid_rate
    FROM ticks t ASOF LEFT JOIN spots s
      ON t.ccy_pair = s.ccy_pair AND t."timestamp" >= s.spot_time
),
ref AS (
    SELECT ccy_pair, convert_price,
           CASE WHEN isnan(conversion_factor) THEN NULL ELSE conversion_factor END AS conversion_factor
    FROM pair_ref
)
SELECT m.tick_id, m."timestamp", m.ccy_pair, m.price, m.source, m.received_at,
       r.convert_price, r.conversion_factor, m.spot_mid_rate,
       CASE
           WHEN r.convert_price = false THEN m.price
           WHEN r.conversion_factor = 0 THEN
               CASE WHEN m.price > 0 THEN 'inf'::DOUBLE WHEN m.price < 0 THEN '-inf'::DOUBLE END
               + m.spot_mid_rate
           ELSE m.price / r.conversion_factor + m.spot_mid_rate
       END AS new_price,
       CASE
           WHEN r.convert_price IS NULL THEN 'ccy_pair not supported'
           WHEN r.convert_price AND m.spot_mid_rate IS NULL THEN 'no preceding data for spot rates'
           ELSE ''
       END AS comments
FROM matched m LEFT JOIN ref r ON m.ccy_pair = r.ccy_pair
