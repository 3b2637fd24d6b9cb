-- Rows per input table and arrival-delay band.
WITH d AS (
    SELECT 'price_ticks' AS table_name, date_diff('microsecond', "timestamp", received_at) AS us FROM price_ticks
    UNION ALL SELECT 'spot_rates', date_diff('microsecond', "timestamp", loaded_at) FROM spot_rates
    UNION ALL SELECT 'security_snaps', date_diff('microsecond', snap_time, loaded_at) FROM security_snaps
)
SELECT table_name,
       CASE WHEN us < 3600000000 THEN 'under_1h' WHEN us < 21600000000 THEN '1h_to_6h'
            WHEN us < 86400000000 THEN '6h_to_24h' ELSE 'over_24h' END AS delay_band,
       count(*)::BIGINT AS "rows"
FROM d GROUP BY ALL
