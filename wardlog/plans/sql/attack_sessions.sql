-- uses: remote_failures
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY rhost ORDER BY ts) + INTERVAL 10 MINUTE AS after_pause
    FROM remote_failures
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY rhost ORDER BY ts) AS number FROM marked
)
SELECT rhost, min(ts) AS started, max(ts) AS ended, count(*) AS failures,
       count(DISTINCT host) AS host_count
FROM numbered
GROUP BY rhost, number
