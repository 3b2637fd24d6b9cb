-- Ticks left-joined to the pair reference on the exact pair code.
SELECT t.tick_id, t."timestamp", t.ccy_pair,
       CASE WHEN isnan(t.price) THEN NULL ELSE t.price END AS price, t.source, t.received_at,
       r.convert_price, CASE WHEN isnan(r.conversion_factor) THEN NULL ELSE r.conversion_factor END AS conversion_factor
FROM price_ticks t LEFT JOIN pair_ref r ON t.ccy_pair = r.ccy_pair
