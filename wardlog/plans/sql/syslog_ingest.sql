-- uses: syslog_envelope, merged_fields
SELECT line_id, ts, ts::DATE AS event_date, sender_ip, message, 'syslog' AS type, syslog5424_pri,
       log_date, host, program, pid, authentication, logname, uid, euid, tty, ruser, rhost,
       user_name, port, log_section, conn_state, pwd, sudo_user, command, parse_failed
FROM merged_fields
WHERE reason IS NULL
