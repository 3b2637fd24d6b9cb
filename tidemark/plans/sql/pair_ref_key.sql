-- Whether the pair code identifies each reference row.
SELECT count(*)::BIGINT AS "rows", count(DISTINCT ccy_pair)::BIGINT AS distinct_pairs,
       count(*) = count(DISTINCT ccy_pair) AND count(ccy_pair) = count(*) AS is_unique
FROM pair_ref
