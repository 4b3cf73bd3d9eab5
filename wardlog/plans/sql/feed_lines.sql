-- Each raw line once.
SELECT DISTINCT * FROM raw_syslog
