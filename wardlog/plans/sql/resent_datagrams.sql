-- uses: syslog_ingest, resent_lines
WITH windows AS (
    SELECT clean, host, rhost,
           time_bucket(INTERVAL 5 MINUTE, ts - INTERVAL 1 MICROSECOND) + to_minutes(unnest([5, 10])) AS tick
    FROM (SELECT *, unnest([false, true]) AS clean FROM syslog_ingest)
    WHERE NOT clean OR line_id NOT IN (SELECT line_id FROM resent_lines)
), hosts AS (
    SELECT clean, tick, host FROM windows GROUP BY clean, tick, host
    QUALIFY row_number() OVER (PARTITION BY clean, tick ORDER BY count(*) DESC, host) <= 500
), remotes AS (
    SELECT clean, tick, host, count(*) AS n
    FROM windows JOIN hosts USING (clean, tick, host)
    WHERE rhost IS NOT NULL
    GROUP BY clean, tick, host, rhost
    QUALIFY row_number() OVER (PARTITION BY clean, tick, host ORDER BY n DESC, rhost) <= 100
)
SELECT 'resend' AS kind, * FROM resent_lines
UNION ALL BY NAME
SELECT 'alert' AS kind, tick AS ts, host, sum(if(clean, 0, n))::BIGINT AS event_count,
       sum(if(clean, n, 0))::BIGINT AS clean_count
FROM remotes
GROUP BY tick, host
HAVING event_count >= 10 AND clean_count < 10
