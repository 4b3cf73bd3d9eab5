-- uses: syslog_envelope, sshd_readings, sudo_readings
WITH tries AS (
    SELECT line_id, 'envelope' AS stage, envelope_failed AS failed FROM envelopes
    UNION ALL SELECT line_id, 'sshd_header', header_failed FROM sshd_headers
    UNION ALL SELECT line_id, line_class, shape_failed FROM sshd_readings
    UNION ALL SELECT line_id, 'sudo', shape_failed FROM sudo_readings
)
SELECT sender_ip, stage, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       failures / attempts AS failure_rate, min(line_id) FILTER (failed) AS example_line_id
FROM tries JOIN envelopes USING (line_id)
GROUP BY sender_ip, stage
