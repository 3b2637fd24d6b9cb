-- The distinct securities.
SELECT DISTINCT security_id FROM security_snaps
