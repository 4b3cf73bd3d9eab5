-- uses: remote_failures as ssh_input, ssh_windows
WITH peaks AS (
    SELECT host, rhost, max(n) AS peak_count
    FROM (SELECT host, rhost, tick, count(*) AS n FROM ssh_windows GROUP BY ALL)
    GROUP BY ALL
)
SELECT host, rhost, count(*) AS failures, count(DISTINCT date_trunc('hour', ts)) AS active_hours,
       peak_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM ssh_input JOIN peaks USING (host, rhost)
GROUP BY ALL
HAVING failures >= 20 AND active_hours >= 6 AND peak_count < 10
