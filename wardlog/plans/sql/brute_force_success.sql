SELECT l.line_id, l.ts, l.host, l.sender_ip, l.rhost, l.user_name, count(*) AS failures,
       count(*) FILTER (f.user_name = l.user_name) AS same_account, min(f.ts) AS first_failure
FROM syslog_store l
JOIN syslog_store f ON f.rhost = l.rhost AND f.ts > l.ts - INTERVAL 10 MINUTE AND f.ts <= l.ts
WHERE l.authentication = 'successful' AND f.authentication = 'failure' AND l.rhost <> ''
GROUP BY ALL
HAVING count(*) >= 10
