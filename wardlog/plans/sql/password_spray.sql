-- uses: remote_failures
SELECT date_trunc('hour', ts) AS hour_start, rhost, count(DISTINCT user_name) AS user_count,
       count(DISTINCT host) AS host_count, count(*) AS failures
FROM remote_failures
WHERE user_name <> ''
GROUP BY ALL
HAVING user_count >= 5
