-- Converted prices as each tick's storing time saw them: only rates loaded by then can match.
WITH ticks AS (
    SELECT *, row_number() OVER () AS row_no FROM price_ticks
),
candidates AS (
    SELECT t.row_no,
           row_number() OVER (PARTITION BY t.row_no ORDER BY s."timestamp" DESC, s.rate_id DESC) AS back,
           CASE WHEN isnan(s.spot_mid_rate) THEN NULL ELSE s.spot_mid_rate END AS spot_mid_rate
    FROM ticks t JOIN spot_rates s
      ON t.ccy_pair = s.ccy_pair AND s.loaded_at <= t.received_at
     AND s."timestamp" BETWEEN t."timestamp" - INTERVAL 1 HOUR AND t."timestamp"
),
matched AS (
    SELECT t.tick_id, t."timestamp", t.ccy_pair, CASE WHEN isnan(t.price) THEN NULL ELSE t.price END AS price,
           t.source, t.received_at, c.spot_mid_rate
    FROM ticks t LEFT JOIN candidates c ON t.row_no = c.row_no AND c.back = 1
)
SELECT m.tick_id, m."timestamp", m.ccy_pair, m.price, m.source, m.received_at,
       r.convert_price, r.conversion_factor, m.spot_mid_rate,
       CASE
           WHEN r.convert_price = false THEN m.price
           WHEN r.conversion_factor = 0 THEN
               CASE WHEN m.price > 0 THEN 'inf'::DOUBLE WHEN m.price < 0 THEN '-inf'::DOUBLE END + m.spot_mid_rate
           ELSE m.price / r.conversion_factor + m.spot_mid_rate
       END AS new_price,
       CASE
           WHEN r.convert_price IS NULL THEN 'ccy_pair not supported'
           WHEN r.convert_price AND m.spot_mid_rate IS NULL THEN 'no preceding data for spot rates'
           ELSE ''
       END AS comments
FROM matched m LEFT JOIN ({pair_ref_rows}) r ON m.ccy_pair = r.ccy_pair
