-- Share of ticks per pair and hour without a usable rate from the preceding hour, and the riskiest pairs.
WITH hours AS (
    SELECT ccy_pair, CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS hour, count(*) AS ticks,
           count(*) FILTER (WHERE age_us IS NULL OR age_us > 3600000000) AS stale_ticks
    FROM ({spot_age_per_tick}) GROUP BY ALL
),
rated AS (
    SELECT *, stale_ticks / ticks AS stale_share,
           ccy_pair IN (SELECT ccy_pair FROM pair_ref WHERE convert_price) AS needs_conversion
    FROM hours
)
SELECT r.*, CASE WHEN needs_conversion THEN 1 + (
           SELECT count(*) FROM rated o
           WHERE o.hour = r.hour AND o.needs_conversion AND o.stale_share > r.stale_share
       ) END AS risk_rank
FROM rated r
