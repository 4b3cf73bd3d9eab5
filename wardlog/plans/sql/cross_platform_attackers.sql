-- uses: remote_failures, event_log
WITH failures AS (
    SELECT rhost AS address, host, ts, true AS linux FROM remote_failures
    UNION ALL
    SELECT ip_address, host, ts, false FROM event_log WHERE log_name = 'Security' AND event_id = 4625
)
SELECT address, count(*) FILTER (linux) AS linux_failures,
       count(*) FILTER (NOT linux) AS windows_failures,
       count(DISTINCT host) FILTER (linux) AS linux_hosts,
       count(DISTINCT host) FILTER (NOT linux) AS windows_hosts,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM failures
WHERE address NOT IN ('', '-')
GROUP BY address
HAVING linux_failures > 0 AND windows_failures > 0
