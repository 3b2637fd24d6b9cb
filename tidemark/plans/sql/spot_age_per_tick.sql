-- Age of the latest usable spot rate at or before each tick, at any age.
WITH usable AS (
    SELECT DISTINCT ccy_pair, "timestamp" AS spot_time FROM spot_rates
    WHERE spot_mid_rate IS NOT NULL AND NOT isnan(spot_mid_rate)
)
SELECT t.tick_id, t."timestamp", t.ccy_pair, u.spot_time,
       date_diff('microsecond', u.spot_time, t."timestamp") AS age_us
FROM price_ticks t ASOF LEFT JOIN usable u ON t.ccy_pair = u.ccy_pair AND t."timestamp" >= u.spot_time
