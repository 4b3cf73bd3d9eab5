-- Each probe with a result once.
SELECT DISTINCT * FROM probes WHERE is_up IS NOT NULL
