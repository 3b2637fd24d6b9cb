-- (pair, time) published under more than one rate id, with the range of usable rates.
SELECT ccy_pair, "timestamp", count(DISTINCT rate_id)::BIGINT AS rates,
       min(CASE WHEN isnan(spot_mid_rate) THEN NULL ELSE spot_mid_rate END) AS min_rate,
       max(CASE WHEN isnan(spot_mid_rate) THEN NULL ELSE spot_mid_rate END) AS max_rate
FROM spot_rates GROUP BY ccy_pair, "timestamp" HAVING count(DISTINCT rate_id) > 1
