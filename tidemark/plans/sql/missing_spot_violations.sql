-- Convertible rows without a spot rate that carry a price or the wrong comment.
SELECT * FROM ({converted_prices}) c
WHERE convert_price AND spot_mid_rate IS NULL
  AND (new_price IS NOT NULL OR comments IS DISTINCT FROM 'no preceding data for spot rates')
