-- Converted prices of the ticks of 2021-11-22, matched against the whole spot table.
SELECT * FROM ({converted_prices}) c
WHERE "timestamp" >= TIMESTAMP '2021-11-22 00:00:00' AND "timestamp" < TIMESTAMP '2021-11-23 00:00:00'
