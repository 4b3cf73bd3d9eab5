-- uses: feed_lines as lines, envelopes
SELECT line_id, syslog5424_pri, log_date, host, program, rest, envelope_failed AS parse_failed
FROM envelopes
