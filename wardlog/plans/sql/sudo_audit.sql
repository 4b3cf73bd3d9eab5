-- uses: syslog_envelope, sudo_readings
SELECT line_id, sha256(to_json(['sudo', line_id::VARCHAR])::VARCHAR) AS alert_id, 'sudo' AS kind,
       ts, host, user_name, tty, pwd, sudo_user, command, message, shape_failed AS parse_failed
FROM envelopes JOIN sudo_readings USING (line_id)
WHERE contains(rest, 'session') IS NOT TRUE
