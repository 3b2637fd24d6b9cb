-- Per security: report rows and non-null values per stdev column.
SELECT security_id, count(*)::BIGINT AS "rows", count(bid_stdev)::BIGINT AS bid_non_null,
       count(mid_stdev)::BIGINT AS mid_non_null, count(ask_stdev)::BIGINT AS ask_non_null
FROM ({stdev_report}) r GROUP BY security_id
