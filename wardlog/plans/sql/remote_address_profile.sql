WITH top_users AS (
    SELECT rhost, user_name AS top_user FROM syslog_store WHERE user_name <> ''
    GROUP BY rhost, user_name
    QUALIFY row_number() OVER (PARTITION BY rhost ORDER BY count(*) DESC, user_name) = 1
)
SELECT rhost, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS line_count,
       count(*) FILTER (authentication = 'failure') AS failures,
       count(*) FILTER (authentication = 'successful') AS successes,
       count(*) FILTER (conn_state = 'closed') AS closes, count(DISTINCT host) AS host_count,
       count(DISTINCT nullif(user_name, '')) AS user_count, top_user
FROM syslog_store LEFT JOIN top_users USING (rhost)
WHERE rhost <> ''
GROUP BY ALL
