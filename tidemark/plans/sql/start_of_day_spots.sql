-- Each pair's last spot row before 2021-11-22 00:00.
SELECT ccy_pair, "timestamp", rate_id,
       CASE WHEN isnan(spot_mid_rate) THEN NULL ELSE spot_mid_rate END AS spot_mid_rate
FROM (SELECT *, row_number() OVER (PARTITION BY ccy_pair ORDER BY "timestamp" DESC, rate_id DESC) AS rn
      FROM spot_rates WHERE "timestamp" < TIMESTAMP '2021-11-22 00:00:00') WHERE rn = 1
