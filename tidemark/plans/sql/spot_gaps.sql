-- Gaps of more than one hour between consecutive distinct spot times of a pair.
SELECT ccy_pair, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) AS gap_us FROM (
    SELECT ccy_pair, lag(t) OVER (PARTITION BY ccy_pair ORDER BY t) AS gap_start, t AS gap_end
    FROM (SELECT DISTINCT ccy_pair, "timestamp" AS t FROM spot_rates)
) WHERE date_diff('microsecond', gap_start, gap_end) > 3600000000
