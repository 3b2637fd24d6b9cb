-- Pass-through rows whose new price is missing or differs from the price.
SELECT * FROM ({converted_prices}) c
WHERE convert_price = false AND (new_price IS NULL OR price IS NULL OR new_price <> price)
