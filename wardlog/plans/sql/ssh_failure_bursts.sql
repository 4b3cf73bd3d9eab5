-- uses: ssh_burst_replay
WITH remotes AS (
    SELECT tick AS ts, host, rhost, count(*) AS n FROM ssh_windows
    WHERE authentication = 'failure' AND rhost IS NOT NULL
    GROUP BY ALL
)
SELECT ts, host, sum(n)::BIGINT AS failures, count(*) AS remote_count,
       first(rhost ORDER BY n DESC, rhost) AS top_rhost, event_count IS NOT NULL AS deployed_alert
FROM remotes LEFT JOIN ssh_burst_replay USING (ts, host)
GROUP BY ALL
HAVING failures >= 10
