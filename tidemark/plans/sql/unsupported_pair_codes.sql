-- Tick pair codes missing from the pair reference, and whether trimming and upper-casing finds them.
SELECT t.ccy_pair, count(*)::BIGINT AS ticks, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       upper(regexp_replace(t.ccy_pair, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN (SELECT ccy_pair FROM pair_ref) AS listed_after_cleanup
FROM price_ticks t
WHERE t.ccy_pair NOT IN (SELECT ccy_pair FROM pair_ref WHERE ccy_pair IS NOT NULL)
GROUP BY t.ccy_pair
