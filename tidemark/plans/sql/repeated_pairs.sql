-- Pair codes listed more than once in the pair reference.
SELECT ccy_pair, count(*)::BIGINT AS copies FROM pair_ref WHERE ccy_pair IS NOT NULL
GROUP BY ccy_pair HAVING count(*) > 1
