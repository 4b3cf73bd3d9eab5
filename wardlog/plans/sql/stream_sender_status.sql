SELECT sender_ip, min(ts) AS first_seen, max(ts) AS last_seen,
       last(line_id ORDER BY ts, line_id) AS last_line_id,
       last(message ORDER BY ts, line_id) AS last_message
FROM raw_syslog
GROUP BY sender_ip
