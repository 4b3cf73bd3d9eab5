-- Each line of envelopes with all its fields and, if it is noise, the reason.
-- uses: sshd_headers, sshd_readings, sudo_readings
WITH first_values AS (
    SELECT line_id, bool_or(shape_failed) AS shape_failed,
           arg_min(COLUMNS(* EXCLUDE (line_id, msg, line_class, precedence, shape_failed)), precedence)
    FROM sshd_readings
    GROUP BY line_id
)
SELECT e.*, pid, msg, authentication, logname, uid, euid, coalesce(c.tty, s.tty) AS tty, ruser, rhost,
       coalesce(c.user_name, s.user_name) AS user_name, port, log_section, conn_state,
       pwd, sudo_user, command,
       (envelope_failed OR header_failed OR c.shape_failed OR s.shape_failed) IS TRUE AS parse_failed,
       CASE WHEN contains(msg, 'more authentication failures') THEN 'pam_summary'
            WHEN contains(msg, 'check pass:') THEN 'check_pass'
            WHEN program = 'sudo' AND contains(rest, 'session') THEN 'sudo_session' END AS reason
FROM envelopes e
LEFT JOIN sshd_headers h USING (line_id)
LEFT JOIN first_values c USING (line_id)
LEFT JOIN sudo_readings s USING (line_id)
