-- The leniently parsed lines that are not noise.
-- uses: syslog_lenient_normalize
SELECT * FROM syslog_lenient_normalize JOIN (SELECT line_id, ts, sender_ip FROM envelopes) USING (line_id)
WHERE NOT is_noise
