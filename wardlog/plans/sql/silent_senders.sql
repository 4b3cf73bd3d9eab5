WITH pauses AS (
    SELECT sender_ip, ts, lead(ts) OVER (PARTITION BY sender_ip ORDER BY ts) AS resumed,
           coalesce(resumed, max(ts) OVER ()) AS ends
    FROM raw_syslog
)
SELECT sender_ip, ts AS silent_from, ends AS silent_until,
       (epoch_us(ends) - epoch_us(ts)) / 1e6 AS silent_seconds, resumed IS NULL AS ongoing
FROM pauses
WHERE ends > ts + INTERVAL 12 HOUR
