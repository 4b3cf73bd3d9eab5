-- uses: syslog_ingest
SELECT event_date, host, r.rhost, count(*) AS line_count,
       sum(coalesce(try_cast(regexp_extract(msg, '^message repeated (\d{1,9}) times: \[', 1) AS INT),
                    1))::BIGINT AS attempts
FROM sshd_readings r JOIN syslog_ingest USING (line_id)
WHERE line_class IN ('failed', 'failed_invalid') AND r.rhost IS NOT NULL
GROUP BY ALL
