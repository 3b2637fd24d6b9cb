-- Per pair and day, the latest converted tick that has a new price.
SELECT ccy_pair, day, "timestamp", tick_id, new_price FROM (
    SELECT ccy_pair, CAST("timestamp" AS DATE) AS day, "timestamp", tick_id, new_price,
           row_number() OVER (PARTITION BY ccy_pair, CAST("timestamp" AS DATE)
                              ORDER BY "timestamp" DESC, tick_id DESC) AS rn
    FROM ({converted_prices}) c WHERE new_price IS NOT NULL
) WHERE rn = 1
