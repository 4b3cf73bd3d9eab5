-- uses: ssh_burst_replay
WITH numbered AS (
    SELECT *, ts - to_minutes(5 * row_number() OVER (PARTITION BY host ORDER BY ts)) AS origin
    FROM ssh_burst_replay
), episodes AS (
    SELECT host, min(ts) AS first_tick, max(ts) AS last_tick, count(*) AS alerts,
           max(event_count) AS peak_count
    FROM numbered
    GROUP BY host, origin
)
SELECT e.*, count(rhost) AS line_count, count(DISTINCT rhost) AS remote_count
FROM episodes e
JOIN syslog_store s ON s.host = e.host AND ts > first_tick - INTERVAL 10 MINUTE AND ts <= last_tick
GROUP BY ALL
