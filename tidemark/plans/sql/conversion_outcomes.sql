-- Converted ticks counted by pair, day and outcome.
SELECT ccy_pair, CAST("timestamp" AS DATE) AS day,
       CASE WHEN convert_price IS NULL THEN 'unsupported'
            WHEN NOT convert_price THEN 'passed'
            WHEN spot_mid_rate IS NULL THEN 'no_spot'
            ELSE 'converted' END AS outcome,
       count(*)::BIGINT AS ticks
FROM ({converted_prices}) c
GROUP BY ALL
