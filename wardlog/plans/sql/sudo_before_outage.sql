-- uses: outage_history
SELECT probe_id, line_id, o.host, o.port, o.ts AS opened, user_name, command,
       (epoch_us(o.ts) - epoch_us(c.ts)) / 1e6 AS lead_seconds
FROM outage_history o
JOIN syslog_store c ON c.host = o.host AND c.ts > o.ts - INTERVAL 10 MINUTE AND c.ts <= o.ts
WHERE program = 'sudo'
