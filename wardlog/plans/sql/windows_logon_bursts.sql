-- uses: event_log
WITH originals AS (
    SELECT * FROM event_log
    WHERE log_name = 'Security' AND event_id = 4625 AND host IS NOT NULL
    QUALIFY record_number IS NULL
         OR row_number() OVER (PARTITION BY host, ts, record_number ORDER BY entry_id) = 1
), windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts - INTERVAL 1 MICROSECOND)
                  + to_minutes(unnest([5, 10])) AS tick
    FROM originals
)
SELECT tick AS ts, host, count(*) AS failures,
       count(DISTINCT ip_address) FILTER (ip_address NOT IN ('', '-')) AS address_count,
       count(DISTINCT translate(target_user, 'abcdefghijklmnopqrstuvwxyz',
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS user_count
FROM windows
GROUP BY tick, host
HAVING failures >= 10
