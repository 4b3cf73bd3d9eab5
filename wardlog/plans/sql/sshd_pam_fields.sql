-- uses: syslog_envelope, sshd_readings
SELECT line_id, line_class, authentication, logname, uid, euid, tty, ruser, rhost, user_name, port,
       log_section, shape_failed
FROM sshd_readings
WHERE line_class IN ('pam_known', 'pam_unknown')
