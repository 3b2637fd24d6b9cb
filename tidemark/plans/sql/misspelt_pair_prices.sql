-- Converted prices of ticks whose pair is listed only once its code is trimmed and in upper case.
WITH misspelt AS (
    SELECT *, upper(regexp_replace(ccy_pair, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS clean_pair
    FROM price_ticks
    WHERE ccy_pair NOT IN (SELECT ccy_pair FROM pair_ref WHERE ccy_pair IS NOT NULL)
      AND clean_pair IN (SELECT ccy_pair FROM pair_ref)
),
price_ticks AS (
    SELECT tick_id, "timestamp", clean_pair AS ccy_pair, price, source, received_at FROM misspelt
),
sent AS (SELECT DISTINCT tick_id, ccy_pair FROM misspelt)
SELECT c.tick_id, c."timestamp", s.ccy_pair, c.ccy_pair AS clean_pair, c.price, c.source, c.received_at,
       c.convert_price, c.conversion_factor, c.spot_mid_rate, c.new_price, c.comments
FROM ({converted_prices}) c JOIN sent s ON c.tick_id = s.tick_id
