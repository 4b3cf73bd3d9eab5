-- uses: syslog_envelope, sshd_headers
SELECT line_id, pid, msg, header_failed, coalesce(array_to_string(classes, ','), '') AS line_classes
FROM sshd_headers
