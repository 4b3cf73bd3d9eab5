-- uses: remote_failures
WITH lists AS (
    SELECT rhost, user_name, count(*) OVER (PARTITION BY rhost) AS size
    FROM (SELECT DISTINCT rhost, user_name FROM remote_failures WHERE user_name <> '')
    QUALIFY size >= 5
)
SELECT a.rhost AS rhost_a, b.rhost AS rhost_b, count(*) AS shared_names,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM lists a JOIN lists b ON a.user_name = b.user_name AND a.rhost < b.rhost
GROUP BY a.rhost, b.rhost, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
