-- The SSH rule before its limit, counting all events and counting failures only.
-- uses: ssh_windows
WITH hosts AS (
    SELECT tick, host FROM ssh_windows GROUP BY tick, host
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, host) <= 500
), remotes AS (
    SELECT failures_only, tick, host, rhost, count(*) AS n
    FROM (SELECT *, unnest([false, true]) AS failures_only FROM ssh_windows)
    JOIN hosts USING (tick, host)
    WHERE rhost IS NOT NULL AND (NOT failures_only OR authentication = 'failure')
    GROUP BY failures_only, tick, host, rhost
    QUALIFY row_number() OVER (PARTITION BY failures_only, tick, host ORDER BY n DESC, rhost) <= 100
)
SELECT failures_only, tick AS ts, host, sum(n)::BIGINT AS event_count,
       to_json(list({'rhost': rhost, 'count': n} ORDER BY n DESC, rhost))::VARCHAR AS connections,
       'Failed SSH connections in last 10 min: ' || sum(n) || ' ' AS message
FROM remotes
GROUP BY failures_only, tick, host
