-- Each line that repeats its sender's message within 100 milliseconds, with the line that began the chain.
-- uses: syslog_envelope
WITH marked AS (
    SELECT *, (ts <= lag(ts) OVER datagram + INTERVAL 100 MILLISECOND) IS TRUE AS is_resend
    FROM envelopes WHERE message IS NOT NULL
    WINDOW datagram AS (PARTITION BY sender_ip, message ORDER BY ts, line_id)
)
SELECT ts, host, line_id, last(if(is_resend, NULL, line_id) IGNORE NULLS) OVER datagram AS original_line_id
FROM marked
WINDOW datagram AS (PARTITION BY sender_ip, message ORDER BY ts, line_id)
QUALIFY is_resend
