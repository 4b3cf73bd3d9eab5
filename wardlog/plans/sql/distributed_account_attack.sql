-- uses: remote_failures
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts - INTERVAL 1 MICROSECOND)
                  + to_minutes(unnest(range(5, 65, 5))) AS tick
    FROM remote_failures
    WHERE user_name <> ''
)
SELECT tick AS ts, user_name, count(DISTINCT rhost) AS remote_count,
       count(DISTINCT host) AS host_count, count(*) AS failures
FROM windows
GROUP BY tick, user_name
HAVING remote_count >= 5
