-- uses: syslog_envelope, sshd_readings
SELECT line_id, line_class, authentication, user_name, rhost, port, logname, uid, euid, tty, ruser,
       log_section, shape_failed
FROM sshd_readings
WHERE line_class IN ('failed_invalid', 'failed', 'accepted')
