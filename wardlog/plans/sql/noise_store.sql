-- uses: syslog_envelope, merged_fields
SELECT line_id, ts, host, program, 'throwaway' AS type, reason, message
FROM merged_fields
WHERE reason IS NOT NULL
