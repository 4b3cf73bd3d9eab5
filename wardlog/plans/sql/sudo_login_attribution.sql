SELECT c.line_id, c.ts, c.host, c.user_name, c.command,
       l.line_id AS login_line_id, l.ts AS login_ts, l.rhost
FROM syslog_store c
LEFT JOIN (FROM syslog_store WHERE authentication = 'successful') l
  ON l.host = c.host AND l.user_name = c.user_name AND l.ts BETWEEN c.ts - INTERVAL 12 HOUR AND c.ts
WHERE c.program = 'sudo' AND c.user_name <> ''
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY l.ts DESC, l.line_id DESC) = 1
