-- uses: syslog_ingest
SELECT unnest(if(program = 'sudo', ['syslog', 'alerts'], ['syslog'])) AS destination,
       line_id, ts, host, program, authentication, rhost, user_name, command, parse_failed
FROM syslog_ingest
