-- Unsupported rows that carry a new price or lack the unsupported comment.
SELECT * FROM ({converted_prices}) c
WHERE convert_price IS NULL AND (new_price IS NOT NULL OR comments IS DISTINCT FROM 'ccy_pair not supported')
