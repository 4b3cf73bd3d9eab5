SELECT line_id, ts, host, user_name, rhost, count(DISTINCT rhost) OVER earlier AS known_addresses,
       last(rhost) OVER earlier AS previous_rhost, last(ts) OVER earlier AS previous_ts
FROM syslog_store
WHERE authentication = 'successful' AND user_name <> '' AND rhost <> ''
WINDOW earlier AS (PARTITION BY user_name ORDER BY ts, line_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY known_addresses > 0
    AND row_number() OVER (PARTITION BY user_name, rhost ORDER BY ts, line_id) = 1
