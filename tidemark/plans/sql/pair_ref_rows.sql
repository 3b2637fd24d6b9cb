-- The pair reference as stored.
SELECT ccy_pair, convert_price, CASE WHEN isnan(conversion_factor) THEN NULL ELSE conversion_factor END AS conversion_factor
FROM pair_ref
