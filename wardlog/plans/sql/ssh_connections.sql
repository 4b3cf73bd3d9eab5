WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY host, pid ORDER BY ts) + INTERVAL 120 SECOND AS reused
    FROM syslog_store
    WHERE program = 'sshd' AND pid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (reused) OVER (PARTITION BY host, pid ORDER BY ts) AS number FROM marked
)
SELECT host, pid, min(ts) AS started, max(ts) AS ended, count(*) AS line_count,
       first(rhost ORDER BY ts, line_id) FILTER (rhost <> '') AS rhost,
       first(user_name ORDER BY ts, line_id) FILTER (user_name <> '') AS user_name,
       count(*) FILTER (authentication = 'failure' AND port <> '') AS failed_passwords,
       CASE WHEN bool_or(authentication = 'successful') THEN 'successful'
            WHEN bool_or(authentication = 'failure') THEN 'failure' ELSE 'none' END AS outcome
FROM numbered
GROUP BY host, pid, number
