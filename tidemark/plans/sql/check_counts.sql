-- Violating-row counts of the eight checks.
SELECT 'check_unique_pair' AS "check", (SELECT count(*) FROM ({repeated_pairs}))::BIGINT AS violations
UNION ALL SELECT 'check_passthrough', (SELECT count(*) FROM ({passthrough_violations}))::BIGINT
UNION ALL SELECT 'check_unsupported', (SELECT count(*) FROM ({unsupported_violations}))::BIGINT
UNION ALL SELECT 'check_missing_spot', (SELECT count(*) FROM ({missing_spot_violations}))::BIGINT
UNION ALL SELECT 'check_unique_snap', (SELECT count(*) FROM ({report_repeated_hours}))::BIGINT
UNION ALL SELECT 'check_increasing_time', (SELECT count(*) FROM ({report_non_increasing}))::BIGINT
UNION ALL SELECT 'check_min_observations', (SELECT count(*) FROM ({report_thin_columns}))::BIGINT
UNION ALL SELECT 'check_non_negative', (SELECT count(*) FROM ({report_negative}))::BIGINT
